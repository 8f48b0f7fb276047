"""Tests for splitting documents into pieces and for both sequence packing strategies."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from celldrift.llm.histogram_packing import assign_slots, plan_slots
from celldrift.llm.pieces import tokenize_and_split
from celldrift.llm.token_matrices import (
    MatrixLayout,
    to_arrow_uri,
    best_fit_decreasing,
    load_shard,
    write_matrices,
)
from tests.compare import collect_sorted
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents

CAPACITY, END = 50, 2


def brute_force_fills(lengths, capacity) -> list[int]:
    fills = []
    for length in sorted(lengths, reverse=True):
        candidates = [fill for fill in fills if fill + length <= capacity]
        if candidates:
            fills[fills.index(max(candidates))] += length
        else:
            fills.append(length)
    return sorted(fills)


@pytest.fixture(scope="module")
def true_pieces(true_ids) -> Counter:
    """Count the expected (doc_id, start, token ids) pieces, splitting each edge-case row from its end."""
    pieces = Counter()
    for doc_id, text in EDGE_CASE_ROWS:
        ids = [*true_ids(text), END]
        for end in range(len(ids), 0, -CAPACITY):
            start = max(0, end - CAPACITY)
            pieces[doc_id, start, tuple(ids[start:end])] += 1
    return pieces


@settings(deadline=None, database=None)
@given(
    st.integers(1, 33).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n)))
    )
)
def test_tree_and_histogram_packing_match_naive_best_fit(case):
    capacity, lengths = case
    lengths *= 3
    rows = best_fit_decreasing(lengths, capacity)
    assert sorted(piece for row in rows for piece in row) == list(range(len(lengths)))
    tree_fills = sorted(sum(lengths[piece] for piece in row) for row in rows)
    plan_fills = Counter()
    for slots in plan_slots(Counter(lengths), capacity):
        for sequence in range(
            slots.first_sequence, slots.first_sequence + slots.sequences
        ):
            assert plan_fills[sequence] == slots.first_offset
            plan_fills[sequence] += slots.per_sequence * slots.length
    assert (
        tree_fills
        == sorted(plan_fills.values())
        == brute_force_fills(lengths, capacity)
    )


def test_plan_stays_small_for_a_trillion_pieces():
    histogram = {length: 10**9 + length**3 for length in range(1, 1025)}
    assert len(plan_slots(histogram, 1024)) < 10_000


@pytest.mark.parametrize("length", [None, 0, 11])
def test_plan_slots_rejects_invalid_length(length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        plan_slots({length: 1}, 10)


def test_splits_only_oversized_documents_with_remainder_first(spark, byte_bpe):
    docs = make_documents(
        spark, [(n_words, " a" * n_words) for n_words in (0, 3, 4, 7)]
    )
    pieces = collect_sorted(
        tokenize_and_split(docs, byte_bpe, 4, END), "doc_id", "piece", "start", "length"
    )
    assert pieces == [(0, 0, 0, 1), (3, 0, 0, 4), (4, 0, 0, 1), (4, 1, 1, 4)] + [
        (7, 0, 0, 4),
        (7, 1, 4, 4),
    ]


def test_assign_slots_packs_all_pieces_contiguously_and_matches_best_fit(
    odd_docs, byte_bpe, true_pieces
):
    pieces = tokenize_and_split(odd_docs, byte_bpe, CAPACITY, END)
    packed = assign_slots(pieces, CAPACITY).collect()
    actual = Counter(
        (p.doc_id, p.start, tuple(np.frombuffer(p.ids, "<u4"))) for p in packed
    )
    assert actual == true_pieces
    fills = defaultdict(int)
    for piece in sorted(packed, key=lambda piece: piece.offset):
        assert fills[piece.sequence_id] == piece.offset
        fills[piece.sequence_id] += piece.length
    assert sorted(fills.values()) == brute_force_fills(
        [p.length for p in packed], CAPACITY
    )
    assert Counter(assign_slots(pieces.repartition(5), CAPACITY).collect()) == Counter(
        packed
    )


def test_assign_slots_handles_column_name_collisions(spark):
    pieces = spark.sql(
        "SELECT 3 AS length, 'a' AS rank, 'b' AS draw, 'c' AS row, 'd' AS offset"
    )
    assert collect_sorted(assign_slots(pieces, 4)) == [(3, "a", "b", "c", 0, 0)]


def test_matrices_contain_all_pieces_and_reset_positions_per_piece(
    odd_docs, byte_bpe, true_pieces, tmp_path
):
    output_dir = f"{tmp_path}/with blank"
    layout = MatrixLayout(CAPACITY, pad_id=7, shard_tokens=20_000)
    index = write_matrices(
        tokenize_and_split(odd_docs, byte_bpe, CAPACITY, END), output_dir, layout
    ).collect()
    shards = {
        name: load_shard(f"{output_dir}/{name}")
        for name in {entry.shard for entry in index}
    }
    assert len(shards) > 3
    actual = Counter()
    for entry in index:
        ids, _, positions = shards[entry.shard]
        row, bounds = ids[entry["row"]], entry.cu_seqlens
        for doc_id, start, low, high in zip(
            entry.doc_ids, entry.starts, bounds, bounds[1:]
        ):
            actual[doc_id, start, tuple(row[low:high])] += 1
            assert positions[entry["row"], low:high].tolist() == list(range(high - low))
        assert set(row[entry.n_tokens :]) <= {7}
        assert zlib.crc32(row[: entry.n_tokens].astype("<u4")) == entry.ids_crc32
    assert actual == true_pieces
    for ids, cu_seqlens, positions in shards.values():
        assert ids.dtype == np.uint16
        assert cu_seqlens.tolist() == [*np.flatnonzero(positions == 0), ids.size]


def test_write_matrices_rejects_token_id_overflow(spark, byte_bpe, tmp_path):
    pieces = tokenize_and_split(
        make_documents(spark, [(1, "")]), byte_bpe, 4, end_id=70_000
    )
    with pytest.raises(Exception, match="does not fit"):
        write_matrices(pieces, str(tmp_path), MatrixLayout(4, pad_id=0))


def test_empty_input_returns_no_sequences(no_docs, byte_bpe, tmp_path):
    pieces = tokenize_and_split(no_docs, byte_bpe, CAPACITY, END)
    assert assign_slots(pieces, CAPACITY).collect() == []
    assert (
        write_matrices(pieces, str(tmp_path), MatrixLayout(CAPACITY, 0)).collect() == []
    )


def test_to_arrow_uri_maps_supported_schemes_and_rejects_others():
    assert to_arrow_uri("s3a://bucket/matrices") == "s3://bucket/matrices"
    assert to_arrow_uri("hdfs://node:8020/matrices") == "hdfs://node:8020/matrices"
    with pytest.raises(ValueError, match="ftp"):
        to_arrow_uri("ftp://host/matrices")
