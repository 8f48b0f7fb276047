"""Build training sequences from raw documents: filter, deduplicate, mask secrets and pack."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, size, struct, when

from celldrift.llm.histogram_packing import assign_slots
from celldrift.llm.host_quality import with_host_verdicts, with_rule_failures
from celldrift.llm.jaccard_join import drop_near_duplicates
from celldrift.llm.pieces import tokenize_and_split
from celldrift.llm.queries import BYTE_BPE, read_corpus_table
from celldrift.llm.secret_scan import with_secret_spans
from celldrift.llm.shingle_sets import Similarity
from celldrift.llm.staging import results_in, stored, working_tables
from celldrift.llm.tokenizer import load_tokenizer

NEAR_DUPLICATES = Similarity(shingle_words=5, percent=80)
SECRET_MASK = "[REDACTED]"
SEQUENCE_TOKENS = 1024
END_ID = 2


def _quoted_columns(docs: DataFrame) -> list[str]:
    """Return backtick-quoted column names, so dots are not parsed as nested field access."""
    return ["`" + name.replace("`", "``") + "`" for name in docs.columns]


def _pack_extra_columns(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select ``text`` and ``required_cols``, nesting non-text columns in ``rest`` to avoid collisions."""
    return docs.select(
        "text",
        *required_cols,
        struct(*_quoted_columns(docs.drop("text"))).alias("rest"),
    )


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a rejected source.

    Null and empty texts are dropped, and long texts are evaluated without truncation. Rows with a
    null source are evaluated on text alone, null IDs get no special handling, and duplicate rows
    are kept or dropped together. Extra columns pass through regardless of name, and empty input
    returns no rows.
    """
    filtered = with_host_verdicts(
        with_rule_failures(_pack_extra_columns(docs, "doc_id", "source"))
    ).filter("kept")
    return filtered.select("text", "rest.*").select(_quoted_columns(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest ID in each cluster of exact or near duplicates.

    Texts are compared without truncation. Among rows that share an ID, at most the one with the
    smallest text is kept. Rows with a null ID, a null text or no words never match other documents.
    Extra columns pass through regardless of name, and empty input returns no rows.
    """
    return drop_near_duplicates(docs, NEAR_DUPLICATES)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask all secrets in the full text and update ``n_chars`` if that column exists.

    All rows are kept, including duplicates. Rows without secrets are unchanged, so a null text or
    count stays null. Extra columns pass through regardless of name, and empty input returns
    no rows.
    """
    masked = with_secret_spans(_pack_extra_columns(docs), mask=SECRET_MASK)
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = when(size("spans") > 0, length).otherwise(col("rest.n_chars"))
        masked = masked.withColumn("rest", col("rest").withField("n_chars", n_chars))
    return masked.select("text", "rest.*").select(_quoted_columns(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its token IDs, checksum and position in a sequence.

    A null or empty text yields one piece containing the EOS token, and long texts are split
    losslessly. Duplicate rows are packed separately, null document IDs stay null, and extra columns
    are dropped. Empty input returns no rows.
    """
    pieces = tokenize_and_split(docs, load_tokenizer(BYTE_BPE), SEQUENCE_TOKENS, END_ID)
    packed = assign_slots(pieces.withColumn("ids_crc32", crc32("ids")), SEQUENCE_TOKENS)
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table, materializing each stage's output as Parquet.

    Null and empty texts fail the quality rules, duplicate rows are removed during deduplication,
    and long texts are split losslessly. Extra columns pass through the first three stages
    regardless of name, and empty input returns no rows. Only the final output remains in the shared
    directory; all intermediate tables are deleted once it is written.
    """
    *cleaning_stages, (final_stage_name, final_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir)
    with working_tables(spark) as materialize:
        with results_in(materialize):
            for _, stage in cleaning_stages:
                docs = materialize(stage(spark, docs, sf_dir))
            sequences = final_stage(spark, docs, sf_dir)
        return stored(sequences, final_stage_name)
