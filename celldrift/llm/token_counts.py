"""Cached token counting, so that each text is encoded only once per tokenizer."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, col, lit, octet_length, sha2, unhex
from pyspark.sql.types import StructType

from celldrift.llm.relations import salted_left_join
from celldrift.llm.staging import stored, working_tables
from celldrift.llm.texts import sanitized_text, with_text_fields
from celldrift.llm.tokenizer import Tokenizer
from celldrift.sources.sinks import ParquetTable

CACHE_SCHEMA = "content_digest binary, n_tokens long, tokenizer_digest string"


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    cache_dir: str,
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row's normalised text.

    The cache is a Parquet table keyed by the SHA-256 of the normalised text and the tokenizer
    version. Only distinct cache misses are encoded, and their counts are appended. If there are no
    misses, texts are hashed during the scan and never shuffled.

    By default, normalisation only replaces null with an empty string and repairs invalid UTF-8,
    because a lossless tokenizer distinguishes all other texts. If training uses cleaned texts, pass
    the cleaning function as ``normalise`` so that variants of a text share one cache entry.

    Long texts are counted in full, without truncation. Each input row produces one output row,
    including duplicates and rows with a null id. Other columns are ignored, and empty input returns
    no rows. Duplicate cache entries appended by two runs do not affect the result.
    """
    spark = docs.sparkSession
    version = tokenizer.version
    schema = StructType.fromDDL(CACHE_SCHEMA)
    cache = ParquetTable(
        spark, cache_dir, schema, ("tokenizer_digest",), rebalance=False
    )

    def read_cache() -> DataFrame:
        return cache.read().filter(col("tokenizer_digest") == version)

    text = normalise(sanitized_text()) if normalise else sanitized_text()
    texts = docs.select("doc_id", text.alias("text")).withColumns(
        {"content_digest": unhex(sha2("text", 256)), "n_bytes": octet_length("text")}
    )
    digests = stored(texts.drop("text"), "digests")
    with working_tables(spark) as store:
        distinct_digests = digests.select("content_digest").distinct()
        cache_misses = store(
            distinct_digests.join(read_cache(), "content_digest", "left_anti")
        )
        if not cache_misses.isEmpty():
            # Partial aggregation deduplicates texts before the shuffle. If there are few misses,
            # Spark also pushes the semi join below the aggregation.
            distinct_texts = texts.groupBy("content_digest").agg(
                any_value("text").alias("text")
            )
            uncached_texts = distinct_texts.join(
                cache_misses, "content_digest", "left_semi"
            )
            new_counts = with_text_fields(
                uncached_texts,
                "n_tokens long",
                lambda text: (len(tokenizer.encode(text)),),
            )
            cache.append(new_counts.withColumn("tokenizer_digest", lit(version)))
    counts = (
        read_cache().groupBy("content_digest").agg(F.min("n_tokens").alias("n_tokens"))
    )
    return salted_left_join(digests, counts, "content_digest", "doc_id").select(
        "doc_id", col("n_bytes").cast("long"), "n_tokens"
    )
