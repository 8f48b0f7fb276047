"""Tests for the pipeline from documents to packed sequences, and for its staging tables."""

from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from celldrift.llm.relations import bounded_sample, salted_left_join
from celldrift.llm.staging import working_tables
from tests.compare import assert_same_table
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, replace_words, random_text


def write_documents(spark, rows, data_dir) -> str:
    docs = make_documents(spark, rows).selectExpr(
        "*", "'en' AS lang", "bigint(length(text)) AS n_chars"
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    return str(data_dir)


def test_pipeline_filters_deduplicates_redacts_and_packs(spark, library_bpe, tmp_path):
    clean = {doc_id: random_text(doc_id, 120) for doc_id in range(1, 9)} | {
        9: random_text(9, 5000)
    }
    low_quality = [
        (20, None),
        (21, ""),
        (22, "buy now " * 60),
        (23, random_text(23).replace(" ", " | ")),
    ]
    duplicates = [(30, clean[1]), (31, replace_words(clean[2], 0, 1)), (3, clean[3])]
    # The password is synthetic test data.
    secret_row = (40, f"{random_text(40)} password=hunter22 {random_text(41)}")
    rows = [
        *clean.items(),
        *low_quality,
        *duplicates,
        secret_row,
        (None, random_text(50), None),
    ]
    packed = corpus_pipeline.run(
        spark, write_documents(spark, rows, tmp_path)
    ).collect()

    ids, fills = defaultdict(list), defaultdict(int)
    for piece in sorted(packed, key=lambda piece: piece.start):
        ids[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
        fills[piece.sequence_id] += piece.length
    texts = {doc_id: library_bpe.decode(tokens[:-1]) for doc_id, tokens in ids.items()}
    assert texts == clean | {
        40: f"{random_text(40)} [REDACTED] {random_text(41)}",
        None: random_text(50),
    }
    assert max(fills.values()) == corpus_pipeline.SEQUENCE_TOKENS


@pytest.mark.parametrize("stage", ["quality_rules", "secret_scan"])
def test_stages_preserve_input_schema(spark, tmp_path, stage):
    # The token is synthetic test data.
    data_dir = write_documents(
        spark, [(1, f"{random_text(1)} token: abcdef")], tmp_path
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    result = dict(corpus_pipeline.STAGES)[stage](spark, docs, data_dir)
    (row,) = result.collect()
    assert result.dtypes == docs.dtypes and row.n_chars == len(row.text)
    assert row.kept == row.spans == row.rest == "extra"


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        (
            "quality_rules",
            [row for row in EDGE_CASE_ROWS if len((row[1] or "").split()) < 50],
        ),
        (
            "near_duplicates",
            [
                (12, random_text(2)),
                (100, random_text(3)),
                (101, max(random_text(4), random_text(5))),
                (2**63 - 1, random_text(7)),
            ],
        ),
        ("secret_scan", []),
    ],
)
def test_cleaning_stages_handle_edge_case_rows_and_special_column_names(
    spark, odd_docs, stage, dropped
):
    docs = odd_docs.selectExpr("*", "1 AS `meta.url`", "int(null) AS `a``b`")
    result = dict(corpus_pipeline.STAGES)[stage](spark, docs, "")
    assert result.dtypes == docs.dtypes
    actual = Counter(
        (row.doc_id, row.text) for row in result.collect() if row[-2:] == (1, None)
    )
    assert actual == Counter(EDGE_CASE_ROWS) - Counter(dropped)


def test_packing_stage_preserves_token_counts_of_edge_case_rows(
    spark, odd_docs, true_ids
):
    lengths = Counter()
    for piece in corpus_pipeline.pack_sequences(spark, odd_docs, "").collect():
        lengths[piece.doc_id] += piece.length
    for doc_id, text in EDGE_CASE_ROWS:
        lengths[doc_id] -= len(true_ids(text)) + 1
    assert set(lengths.values()) == {0}


def test_empty_input_returns_no_sequences_and_leaves_only_output_files(spark, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_files = set(checkpoint_dir.rglob("*.parquet"))
    sequences = corpus_pipeline.run(spark, write_documents(spark, [], tmp_path))
    assert sequences.collect() == []
    new_files = {
        file.as_uri()
        for file in set(checkpoint_dir.rglob("*.parquet")) - existing_files
    }
    assert new_files and new_files == set(sequences.inputFiles())


def test_working_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with working_tables(spark) as materialize:
        file = Path(materialize(spark.range(3)).inputFiles()[0].removeprefix("file://"))
        assert file.exists() and file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not file.exists()


def test_salted_left_join_matches_plain_left_join(spark):
    skewed_df = spark.range(500).selectExpr(
        "id", "if(id % 3 = 0, 0, nullif(id, 7)) AS key"
    )
    lookup_df = spark.range(400).selectExpr("id AS key", "-id AS value")
    assert_same_table(
        salted_left_join(skewed_df, lookup_df, "key", "id"),
        skewed_df.join(lookup_df, "key", "left"),
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    first, second = (
        bounded_sample(spark.range(0, 9000, 1, n), "id", 50).collect() for n in (1, 7)
    )
    assert first == second and len(first) == 50
