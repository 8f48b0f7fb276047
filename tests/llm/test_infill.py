"""Tests for the fill-in-the-middle (FIM) transform and its chunk cache, using a line-based reference."""

import hashlib
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from celldrift.llm import content_chunks, queries, queries_sql
from celldrift.llm.content_chunks import (
    ChunkingConfig,
    chunk_digest,
    build_chunk_cache,
    split_chunks,
)
from celldrift.llm.infill import (
    InfillConfig,
    find_split_points,
    restore_text,
    with_infill,
)
from tests.compare import assert_same_table, collect_sorted
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, random_text, run_corpus_sql

TINY_CHUNKS = ChunkingConfig(least_chars=2, spacing=4, most_chars=9)
RESULT_COLUMNS = ("doc_id", "n_lines", "form", "prefix_chars", "middle_chars", "output")


def random_lines(seed: int, num_lines: int = 60) -> str:
    return "".join(f"{random_text(1000 * seed + i, 9)}\n" for i in range(num_lines))


def split_lines(text: str) -> list[str]:
    return re.findall(r"[^\n]*\n|[^\n]+", text)


def reference_infill(doc_id, text, config: InfillConfig) -> tuple:
    lines = split_lines(text := text or "")
    digest = hashlib.sha256(f"{config.seed}:{doc_id}".encode()).hexdigest()
    draw_a, draw_b, rate_draw, order_draw = (
        int(digest[start : start + 8], 16) for start in range(0, 32, 8)
    )
    has_sentinel = any(sentinel in text for sentinel in config.sentinels)
    if (
        doc_id is None
        or not text
        or has_sentinel
        or rate_draw % 100 >= config.infill_percent
    ):
        return doc_id, len(lines), "plain", None, None, text
    low, high = sorted(draw % (len(lines) + 1) for draw in (draw_a, draw_b))
    prefix, middle, suffix = map("".join, (lines[:low], lines[low:high], lines[high:]))
    context = [config.prefix_mark + prefix, config.suffix_mark + suffix]
    form = "spm" if order_draw % 100 < config.suffix_first_percent else "psm"
    output = (
        "".join(context if form == "psm" else context[::-1])
        + config.middle_mark
        + middle
    )
    return doc_id, len(lines), form, len(prefix), len(middle), output


@pytest.mark.parametrize(
    "infill",
    [InfillConfig(), InfillConfig(3, 60, 20, "<|pre|>", "(suf*)", "\\E😀")],
    ids=["default", "own"],
)
def test_output_matches_reference_and_round_trips(spark, infill):
    texts = ["\n", "\n\n\nx", "a<S>\nb", "<P\n>\n<M", "😀\né\r\n 日\n<", "x\n" * 50_000]
    texts += [
        random_lines(1) + random_lines(seed, 3) + random_lines(2)
        for seed in range(3, 9)
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts * 4, 200)]
    docs = make_documents(spark, rows).selectExpr(
        "*", "1 AS form", "2 AS output", "3 AS n_lines"
    )
    result = with_infill(docs, infill)
    actual = result.select(
        *RESULT_COLUMNS, "text", restore_text("output", "form", infill)
    ).collect()
    assert Counter(row[:6] for row in actual) == Counter(
        reference_infill(*row, infill) for row in rows
    )
    assert all(restored == (text or "") for *_, text, restored in actual)
    assert {row.form for row in actual} == {"plain", "psm", "spm"}
    assert set(docs.columns) < set(result.columns)


@given(st.text("ab😀\n", max_size=80), st.integers(0, 2**32), st.integers(0, 2**32))
def test_chunk_based_split_points_match_line_based_reference(text, draw_a, draw_b):
    lines = split_lines(text)
    low, high = sorted(
        len("".join(lines[: draw % (len(lines) + 1)])) for draw in (draw_a, draw_b)
    )
    assert find_split_points(text, (draw_a, draw_b), TINY_CHUNKS, {})[:3] == (
        len(lines),
        low,
        high - low,
    )


def test_chunks_are_size_bounded_and_stable_after_insertion(monkeypatch):
    text = random_lines(1, 400) + "x" * 5000
    chunks = list(split_chunks(text, ChunkingConfig()))
    assert "".join(chunks) == text and all(
        64 <= len(chunk) <= 1024 for chunk in chunks[:-1]
    )
    assert (
        len(set(chunks) - set(split_chunks(f"A new opening. {text}", ChunkingConfig())))
        <= 2
    )
    monkeypatch.setattr(content_chunks, "_HASHED_AT_ONCE", 97)
    assert list(split_chunks(text, ChunkingConfig())) == chunks


def test_cache_hit_requires_matching_content():
    text, config = "ab\ncd\nef", ChunkingConfig()
    colliding_cache = {chunk_digest(text): ("a\nb", [2])}
    assert find_split_points(text, (1, 2), config, colliding_cache) == (3, 3, 3, 1, 0)
    assert find_split_points(
        text, (1, 2), config, {chunk_digest(text): (text, [3, 6])}
    ) == (3, 3, 3, 1, 1)


def test_shared_passage_hits_cache_at_any_offset(spark):
    rows = [(n, random_text(n, 5 * n) + random_lines(1, 200)) for n in range(6)] + [
        (9, random_lines(2, 200))
    ]
    *shared_rows, unique_row = collect_sorted(
        with_infill(make_documents(spark, rows)), "doc_id", "n_cached", "n_chunks"
    )
    assert (
        all(n_cached >= 0.9 * n_chunks for _, n_cached, n_chunks in shared_rows)
        and unique_row[1] == 0
    )


def test_full_cache_keeps_most_frequent_chunks(spark):
    docs = make_documents(
        spark, enumerate([random_lines(1)] * 9 + [random_lines(2, 600)] * 2)
    )
    cache = build_chunk_cache(docs, ChunkingConfig(cached_chunks=30))
    assert {content for content, _ in cache.values()} == set(
        split_chunks(random_lines(1), ChunkingConfig())
    )


@pytest.mark.parametrize(
    "marks", [("<P>", "<P>", "<M>"), ("##", "<S>", "<M>"), ("ab", "bc", "d")]
)
def test_rejects_overlapping_sentinels(marks):
    with pytest.raises(ValueError, match="overlap"):
        InfillConfig(7, 100, 50, *marks)


def test_empty_input_returns_no_rows(no_docs):
    assert with_infill(no_docs).collect() == []


def test_job_matches_reference_sql(spark, sample_dir):
    expected = run_corpus_sql(sample_dir, queries_sql.INFILLED_DOCUMENTS)
    assert (
        assert_same_table(queries.infilled_documents(spark, sample_dir), expected) > 0
    )
