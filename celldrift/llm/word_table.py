"""Byte-level BPE encoding via a lookup table of distinct words, and decoding via the vocabulary.

BPE merges never cross word boundaries, so a text's token ids are the concatenated ids of its words
and each distinct word is encoded only once. A bounded number of frequent words are joined map-side,
which also removes the hot keys from the shuffle join that handles the remaining words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    octet_length,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from celldrift.llm.relations import is_most_frequent
from celldrift.llm.staging import stored, working_tables
from celldrift.llm.texts import sanitized_text, with_text_fields
from celldrift.llm.tokenizer import ByteBpeTokenizer, Tokenizer
from celldrift.llm.words import split_words

MAX_FREQUENT_WORDS = 2**19
MAX_FREQUENT_WORD_BYTES = 32


def _vocabulary(tokenizer: Tokenizer) -> tuple[dict[bytes, int], dict[str, int]]:
    if not isinstance(tokenizer, ByteBpeTokenizer):
        raise ValueError("Only plain byte-level BPE can be applied word by word.")
    return tokenizer.vocabulary()


def build_word_table(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each distinct ``word`` in the corpus with its count (``uses``) and token ``ids``."""
    _, special_tokens = _vocabulary(tokenizer)
    special_words = split_words(pa.array(list(special_tokens), pa.string()))
    if len(special_words.flatten()) > len(special_tokens) or any(
        token != token.strip() for token in special_tokens
    ):
        raise ValueError("A special token of this tokenizer would be split into words.")

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = split_words(batch["text"]).flatten().value_counts()
            yield pa.record_batch(counts.flatten(), ["text", "uses"])

    batch_counts = docs.select(sanitized_text().alias("text")).mapInArrow(
        count_words, "text string, uses long"
    )
    word_counts = batch_counts.groupBy("text").agg(F.sum("uses").alias("uses"))
    encoded = with_text_fields(
        word_counts, "ids array<int>", lambda word: (tokenizer.encode(word).tolist(),)
    )
    return encoded.withColumnRenamed("text", "word")


def _is_frequent(word_table: DataFrame, max_words: int) -> Column:
    """Build a predicate for the most frequent short, repeated words, up to ``max_words``."""
    is_eligible = (col("uses") > 1) & (octet_length("word") <= MAX_FREQUENT_WORD_BYTES)
    return is_eligible & is_most_frequent(word_table.filter(is_eligible), max_words)


def _rare_words(frequent_words: pa.Array) -> Column:
    """Return the words of each text that are not in ``frequent_words``, preserving order."""

    @arrow_udf("array<string>")
    def extract_rare_words(texts: pa.Array) -> pa.Array:
        word_lists = split_words(texts)
        indices = pc.indices_nonzero(
            pc.invert(pc.is_in(word_lists.values, value_set=frequent_words))
        )
        offsets = np.searchsorted(indices.cast(pa.int32()), word_lists.offsets)
        return pa.ListArray.from_arrays(offsets, word_lists.values.take(indices))

    return extract_rare_words(sanitized_text())


def _frequent_word_indices(frequent_words: pa.Array) -> Column:
    """Return each word's 1-based index in ``frequent_words``, or 0, compressed for the shuffle."""

    @arrow_udf("binary")
    def pack_word_indices(texts: pa.Array) -> pa.Array:
        word_lists = split_words(texts)
        indices = (
            pc.index_in(word_lists.flatten(), value_set=frequent_words)
            .fill_null(-1)
            .to_numpy()
        )
        index_bytes = (indices + 1).astype("<u4").view(np.uint8).reshape(-1, 4)
        ends = np.cumsum(pc.list_value_length(word_lists).to_numpy())
        compress = zstandard.ZstdCompressor(level=1).compress
        # Group bytes by significance for better compression: common words have zero high bytes.
        return pa.array(
            [compress(part.T.tobytes()) for part in np.split(index_bytes, ends[:-1])]
        )

    return pack_word_indices(sanitized_text())


def _merge_token_ids(
    word_indices: Column, rare_ids: Column, frequent_ids: pa.Array
) -> Column:
    """Build each text's token ids from its word indices, using the next rare word at each 0."""

    @arrow_udf("array<int>")
    def merge_ids(packed: pa.Array, rare_lists: pa.Array) -> pa.Array:
        decompress = zstandard.ZstdDecompressor().decompress
        parts = [
            np.frombuffer(decompress(blob.as_py()), np.uint8).reshape(4, -1)
            for blob in packed
        ]
        indices = np.hstack(parts).T.copy().view("<u4").ravel().astype(np.int32) - 1
        rare_positions = np.flatnonzero(indices < 0)
        indices[rare_positions] = len(frequent_ids) + np.arange(len(rare_positions))
        id_lookup = pa.concat_arrays(
            [frequent_ids, rare_lists.flatten().cast(frequent_ids.type)]
        )
        ids_by_word = id_lookup.take(indices)
        word_offsets = np.cumsum([0, *(part.shape[1] for part in parts)])
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(word_offsets), ids_by_word.values
        )

    return merge_ids(word_indices, rare_ids)


def encode_documents(
    docs: DataFrame, tokenizer: Tokenizer, max_frequent_words: int = MAX_FREQUENT_WORDS
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of each full text, identical to the tokenizer's.

    Up to ``max_frequent_words`` words of at most ``MAX_FREQUENT_WORD_BYTES`` bytes are broadcast.
    This limit affects only the shuffle size, never the result.

    A null or empty text has no token ids. Each input row produces one output row, including
    duplicates and rows with a null or non-unique ``doc_id``. Other columns are ignored, and empty
    input returns no rows.
    """
    join_key = struct("doc_id", xxhash64("text").alias("text_hash")).alias("key")
    texts = docs.select(join_key, "text")
    with working_tables(docs.sparkSession) as store:
        word_table = store(build_word_table(docs, tokenizer))
        is_frequent = _is_frequent(word_table, max_frequent_words)
        frequent_table = (
            word_table.filter(is_frequent).toArrow().sort_by([("uses", "descending")])
        )
        words, ids = (frequent_table[name].combine_chunks() for name in ("word", "ids"))
        rare_words = texts.select(
            "key", posexplode(_rare_words(words)).alias("position", "word")
        )
        ordered_ids = sort_array(collect_set(struct("position", "ids")))["ids"]
        rare_by_doc = rare_words.join(word_table.filter(~is_frequent), "word").groupBy(
            "key"
        )
        rare_by_doc = stored(
            rare_by_doc.agg(ordered_ids.alias("rare_ids")), "rare-words"
        )
    indexed_docs = texts.select("key", _frequent_word_indices(words).alias("numbers"))
    return indexed_docs.join(rare_by_doc, "key", "left").select(
        "key.doc_id",
        _merge_token_ids(col("numbers"), col("rare_ids"), ids).alias("ids"),
    )


def with_decoded_text(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode each row's ``ids`` into a ``text`` column, replacing any existing one.

    The vocabulary is small enough to ship with every task, so ids are looked up and their tokens
    concatenated map-side, without a shuffle. Special tokens are decoded to their text, null and
    unknown ids are skipped, invalid UTF-8 is replaced with U+FFFD, and null or empty ``ids`` decode
    to an empty string.
    """
    ordinary_tokens, special_tokens = _vocabulary(tokenizer)
    vocabulary = ordinary_tokens | {
        token.encode(): token_id for token, token_id in special_tokens.items()
    }
    vocab_ids = pa.array(vocabulary.values(), pa.int32())
    vocab_tokens = pa.array(vocabulary.keys())

    @arrow_udf("string")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        tokens = vocab_tokens.take(
            pc.index_in(id_lists.flatten(), value_set=vocab_ids)
        ).fill_null(b"")
        offsets = np.append(
            0, np.cumsum(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        )
        text_bytes = pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), b"")
        return pa.array(
            [raw.as_py().decode(errors="replace") for raw in text_bytes], pa.string()
        )

    return encoded.withColumn("text", decode_ids(col("ids").cast("array<int>")))
