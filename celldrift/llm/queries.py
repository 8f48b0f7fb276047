"""Corpus jobs. Each applies one operator to a full table and returns row-level results."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    explode,
    lit,
    map_from_arrays,
    sha2,
    size,
)

from celldrift.llm import host_quality, personal_data, secret_scan, spans
from celldrift.llm.content_chunks import ChunkingConfig
from celldrift.llm.histogram_packing import assign_slots
from celldrift.llm.infill import InfillConfig, restore_text, with_infill
from celldrift.llm.inverted_lists import Bm25Params
from celldrift.llm.jaccard_join import link_documents
from celldrift.llm.lexical_search import search, write_index
from celldrift.llm.line_quality import (
    TrainingConfig,
    train_line_model,
    with_quality_scores,
)
from celldrift.llm.pieces import tokenize_and_split
from celldrift.llm.shingle_sets import Similarity
from celldrift.llm.staging import stored
from celldrift.llm.token_counts import count_tokens
from celldrift.llm.token_matrices import MatrixLayout, write_matrices
from celldrift.llm.tokenizer import load_tokenizer
from celldrift.llm.url_filter import classify_urls
from celldrift.llm.vector_dedup import IndexSettings, link_vectors
from celldrift.llm.word_table import encode_documents, with_decoded_text
from celldrift.sources.storage import resolve_output_folder
from celldrift.sources.tables import catalog_name, table_path

__all__ = [
    "packed_token_matrices",
    "document_token_counts",
    "document_secrets",
    "page_verdicts",
    "embedding_duplicates",
    "document_personal_data",
    "document_quality",
    "similar_documents",
    "bpe_round_trip",
    "packed_pieces",
    "infilled_documents",
    "ranked_documents",
    "document_quality_scores",
]

BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"
END_OF_TEXT_ID = 50256

# Active URL rules, mapping a host and path prefix to the verdict for matching URLs.
URL_RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table from a directory or a ``catalog:`` database."""
    table = catalog_name(data_dir, name)
    return (
        spark.read.table(table)
        if table
        else spark.read.parquet(table_path(data_dir, name))
    )


def packed_token_matrices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    capacity: int = 2048,
    tokenizer_file: str = BYTE_BPE,
    end_id: int = END_OF_TEXT_ID,
) -> DataFrame:
    """Write all documents as packed token ID matrices and return the row index.

    The shards and index are written to ``token_matrices``; the ``folder`` column holds its path.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/token_matrices"
    docs = read_corpus_table(spark, data_dir)
    pieces = tokenize_and_split(docs, load_tokenizer(tokenizer_file), capacity, end_id)
    index = write_matrices(pieces, folder, MatrixLayout(capacity, pad_id=end_id))
    return index.withColumn("folder", lit(folder))


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    token_limit: int = 4096,
    tokenizer_file: str = PIECE_BPE,
) -> DataFrame:
    """Count the bytes and tokens in each document and add an ``over_limit`` flag.

    Counts are cached in the ``token_counts`` table, so later runs with the same output directory
    only tokenize new texts.
    """
    cache_dir = f"{resolve_output_folder(spark, output_dir)}/token_counts"
    docs = read_corpus_table(spark, data_dir)
    counts = count_tokens(docs, load_tokenizer(tokenizer_file), cache_dir)
    return counts.withColumn("over_limit", col("n_tokens") > token_limit)


def _span_report(scanned_df: DataFrame, kinds: Iterable[str]) -> DataFrame:
    """Return each document's pattern match counts by kind, a hash of the matches, and all spans."""
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])

    def count_matches(kind: str) -> Column:
        return size(F.filter(pattern_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return scanned_df.select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in kinds),
        sha2(spans.format_spans(pattern_spans), 256).alias("base_sha256"),
        spans.format_spans(col("spans")).alias("spans"),
    )


def document_secrets(
    spark: SparkSession,
    data_dir: str,
    rules: secret_scan.NoveltyRules = secret_scan.NoveltyRules(),
) -> DataFrame:
    """Detect secrets in each document: known formats and high-entropy strings near keywords."""
    docs = read_corpus_table(spark, data_dir)
    return _span_report(
        secret_scan.with_secret_spans(docs, rules=rules), secret_scan.PATTERNS
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page based on the longest matching rule in ``URL_RULES``."""
    rule_map = map_from_arrays(lit(list(URL_RULES)), lit(list(URL_RULES.values())))
    rules = spark.range(1, numPartitions=1).select(
        explode(rule_map).alias("rule", "verdict")
    )
    return classify_urls(read_corpus_table(spark, data_dir, "pages"), rules)


def embedding_duplicates(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 0.95,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Cluster embeddings by cosine similarity, ignoring labels, and keep one per cluster."""
    return link_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), threshold, settings
    )


def document_personal_data(
    spark: SparkSession, data_dir: str, sample_docs: int = 4000
) -> DataFrame:
    """Detect PII in each document, using a model trained on ``sample_docs`` documents."""
    docs = read_corpus_table(spark, data_dir)
    model = personal_data.train_without_labels(docs, sample_docs)
    return _span_report(
        personal_data.with_pii_spans(docs, model), personal_data.PII_KINDS
    )


def document_quality(
    spark: SparkSession,
    data_dir: str,
    rules: host_quality.QualityRules = host_quality.QualityRules(),
) -> DataFrame:
    """Evaluate each document against the quality rules and its source host's failure rate."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "source", "text")
    signals = stored(
        host_quality.with_rule_failures(docs, rules).drop("text"), "quality-signals"
    )
    return host_quality.with_host_verdicts(signals, rules).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rules_failed",
        "host",
        "host_rate",
        "host_rejected",
    )


def similar_documents(
    spark: SparkSession,
    data_dir: str,
    similarity: Similarity = Similarity(shingle_words=4, percent=85),
) -> DataFrame:
    """Link near-duplicate documents by shingle similarity and assign connected component IDs."""
    return link_documents(read_corpus_table(spark, data_dir), similarity)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_file: str = BYTE_BPE
) -> DataFrame:
    """Encode and decode each document, returning hashes of the token IDs and decoded text."""
    tokenizer = load_tokenizer(tokenizer_file)
    encoded = encode_documents(read_corpus_table(spark, data_dir), tokenizer)
    return with_decoded_text(encoded, tokenizer).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    capacity: int = 1024,
    tokenizer_file: str = BYTE_BPE,
    end_id: int = 2,
) -> DataFrame:
    """Return the packing plan for all documents: each piece's sequence, offset and checksum."""
    docs = read_corpus_table(spark, data_dir)
    pieces = tokenize_and_split(docs, load_tokenizer(tokenizer_file), capacity, end_id)
    return assign_slots(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def infilled_documents(
    spark: SparkSession,
    data_dir: str,
    infill: InfillConfig = InfillConfig(),
    chunking: ChunkingConfig = ChunkingConfig(),
) -> DataFrame:
    """Apply fill-in-the-middle to each document and hash the transformed and restored text."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return with_infill(docs, infill, chunking).select(
        "doc_id",
        col("n_lines").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("output", 256).alias("output_sha256"),
        sha2(restore_text("output", "form", infill), 256).alias("restored_sha256"),
    )


def ranked_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    count: int = 10,
    ranking: Bm25Params = Bm25Params(),
) -> DataFrame:
    """Return the top BM25 matches for each benchmark item, e.g. to check for contamination.

    The index is written to ``search_index`` and can be reused with ``SearchIndex.open``.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/search_index"
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    index = write_index(read_corpus_table(spark, data_dir), benchmark, folder, ranking)
    return search(index, benchmark, count)


def document_quality_scores(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 0.7,
    training: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Train a line-level quality model on ``labels.quality`` and use it to score every document.

    A quarter of the IDs are ``held_out``. Their labels are never read, so they can be used to
    evaluate the model.
    """
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    model = train_line_model(
        docs, labels.selectExpr("doc_id", "quality AS label"), training
    )
    return with_quality_scores(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
        "n_lines",
        size("bad_lines").cast("long").alias("n_bad_lines"),
    )
