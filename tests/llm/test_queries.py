"""Tests for the corpus jobs on sample data, against tokenizer libraries and reference regexes."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from celldrift import cli
from celldrift.llm import queries
from celldrift.llm.token_matrices import load_shard
from celldrift.llm.tokenizer import load_tokenizer
from tests.compare import collect_sorted
from tests.llm.corpus import make_documents


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    table = (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    return dict(zip(table["doc_id"], table["text"]))


@pytest.fixture(scope="module")
def ids(texts, true_ids) -> dict[int, list[int]]:
    return {doc_id: true_ids(text) for doc_id, text in texts.items()}


def test_token_counts_flag_long_documents(spark, sample_dir, texts):
    encode = load_tokenizer(queries.PIECE_BPE).encode
    counts = [
        (doc_id, len(text.encode()), len(encode(text)))
        for doc_id, text in texts.items()
    ]
    expected = [(*row, row[2] > 4096) for row in counts]
    assert collect_sorted(queries.document_token_counts(spark, sample_dir)) == expected
    assert any(row[3] for row in expected)


def test_bpe_round_trip_digests_match_reference_ids_and_texts(
    spark, sample_dir, texts, ids
):
    assert collect_sorted(queries.bpe_round_trip(spark, sample_dir)) == [
        (
            doc_id,
            len(token_ids),
            sha256(",".join(map(str, token_ids))),
            sha256(texts[doc_id]),
        )
        for doc_id, token_ids in ids.items()
    ]


def test_packed_pieces_cover_all_tokens_within_one_percent_overhead(
    spark, sample_dir, ids
):
    covered, fills = Counter(), Counter()
    for piece in sorted(queries.packed_pieces(spark, sample_dir).collect()):
        piece_ids = np.array([*ids[piece.doc_id], 2], "<u4")[
            piece.start : piece.start + piece.length
        ]
        assert (piece.start, piece.ids_crc32) == (
            covered[piece.doc_id],
            zlib.crc32(piece_ids),
        )
        covered[piece.doc_id] += piece.length
        fills[piece.sequence_id] += piece.length
    assert covered == {doc_id: len(token_ids) + 1 for doc_id, token_ids in ids.items()}
    assert max(fills.values()) == 1024 and len(fills) <= 1.01 * math.ceil(
        covered.total() / 1024
    )


def test_token_matrices_round_trip_all_documents(spark, sample_dir, ids, tmp_path):
    index = queries.packed_token_matrices(spark, sample_dir, str(tmp_path)).collect()
    matrices = {
        e.shard: load_shard(f"{e.folder}/{e.shard}")[0] for e in index if e["row"] == 0
    }
    pieces = sorted(
        (doc_id, start, matrices[e.shard][e["row"], low:high].tolist())
        for e in index
        for doc_id, start, low, high in zip(
            e.doc_ids, e.starts, e.cu_seqlens, e.cu_seqlens[1:]
        )
    )
    restored = defaultdict(list)
    for doc_id, _, tokens in pieces:
        restored[doc_id] += tokens
    assert restored == {
        doc_id: [*token_ids, queries.END_OF_TEXT_ID]
        for doc_id, token_ids in ids.items()
    }


def test_detects_sample_secrets_without_false_positives(spark, sample_dir, texts):
    secret_pattern = re.compile(r'(?i)token = "\w{6}')
    actual = collect_sorted(
        queries.document_secrets(spark, sample_dir).filter("spans != ''"), "doc_id"
    )
    assert (
        actual
        == [(doc_id,) for doc_id, text in texts.items() if secret_pattern.search(text)]
        != []
    )


def test_span_reports_count_and_hash_pattern_matches_and_list_all_spans(
    spark, tmp_path
):
    # The credentials and PII are synthetic test data.
    text = "secret: abcdef\nauth q7Zr+Vx2LmP9wKd4TnB6\n1.2.3.4@mail.org, or call (415) 555-0134"
    make_documents(spark, [(1, text), (2, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_sorted(queries.document_secrets(spark, str(tmp_path))) == [
        (1, 1, 0, 0, sha256("assign:0:14"), "assign:0:14,novel:20:40"),
        (2, 0, 0, 0, sha256(""), ""),
    ]
    assert collect_sorted(queries.document_personal_data(spark, str(tmp_path))) == [
        (
            1,
            1,
            1,
            0,
            0,
            sha256("email:41:57,ip:41:48"),
            "email:41:57,ip:41:48,phone:67:81",
        ),
        (2, 0, 0, 0, 0, sha256(""), ""),
    ]


@pytest.mark.parametrize("name", queries.__all__)
def test_cli_defaults_match_job_defaults(name):
    job = getattr(queries, name)
    options = cli.build_parser({name: job}).parse_args([name, "data"])
    assert tuple(cli.build_job_kwargs(job, options).values()) == (
        job.__defaults__ or ()
    )
