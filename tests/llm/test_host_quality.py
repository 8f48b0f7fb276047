"""Tests for document quality rules and host-level filtering."""

import re

import numpy as np
import pytest

from celldrift.llm import queries, queries_sql
from celldrift.llm.host_quality import (
    SIGNALS,
    fit_beta_prior,
    with_host_verdicts,
    with_rule_failures,
)
from celldrift.operators import joins
from tests.compare import assert_same_table, collect_sorted
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, random_text, run_corpus_sql


def test_signals_match_hand_computed_values(spark):
    texts = [None, "a b c a b c d", "é<b>\u00a0x\x0b#\n \n \nx\nx\nx \n", "a a a a"]
    actual = collect_sorted(
        with_rule_failures(make_documents(spark, enumerate(texts))), "doc_id", *SIGNALS
    )
    assert actual == [
        (0, 0, 0, 0, 0, 0, 0),
        (1, 7, 7, 0, 0, 6, 1),
        (2, 5, 10, 3, 1, 0, 4),
        (3, 4, 4, 0, 0, 4, 1),
    ]


def test_each_rule_fails_just_past_threshold(spark):
    words = [f"w{i}" for i in range(50)]
    expected = {
        " ".join(words): (False, False),
        " ".join(words[1:]): (True, True),
        " ".join(words + ["x"] * 50): (False, False),
        " ".join(words + ["x"] * 51): (True, True),
        " ".join(words) + "#####": (False, False),
        " ".join(words) + "######": (False, True),
        " ".join(words) + "\nx" * 3: (False, False),
        " ".join(words) + "\nx" * 4: (False, True),
    }
    result = with_rule_failures(make_documents(spark, enumerate(expected)))
    failure_flags = collect_sorted(result, "doc_id", "base_failed", "rules_failed")
    assert [row[1:] for row in failure_flags] == list(expected.values())


def test_beta_prior_recovers_parameters_despite_large_outlier_host(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 60, 3000)
    counts = [*zip(sizes.tolist(), rng.binomial(sizes, rng.beta(2, 8, 3000)).tolist())]
    hosts = spark.createDataFrame(
        [*counts, (10**9, 10**9)], "host_docs long, host_failures long"
    )
    assert fit_beta_prior(hosts) == pytest.approx((0.2, 10), rel=0.15)


@pytest.mark.parametrize("broadcast_limit", [joins.BROADCAST_ROWS, -1])
def test_drops_passing_pages_only_when_host_has_enough_failures(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_limit)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_limit)
    page_counts = {f"good{n}.org": (18, 2) for n in range(20)}
    page_counts |= {
        "https://WWW.spam.com/a": (2, 30),
        "spam.com": (2, 30),
        "new.org": (1, 2),
    }
    page_counts |= {None: (1, 30)}
    rows = [
        (0, text, source)
        for source, (num_passing, num_failing) in page_counts.items()
        for text in [random_text(1)] * num_passing + ["short"] * num_failing
    ]
    result = with_host_verdicts(
        with_rule_failures(make_documents(spark, rows))
    ).collect()
    assert len(result) == len(rows) and {row.salt for row in result} == {"extra"}
    assert {row.host for row in result if row.host_rejected} == {"spam.com"}
    assert all(
        row.kept == (row.text != "short" and row.host != "spam.com") for row in result
    )
    assert 0.1 < next(row.host_rate for row in result if row.host == "new.org") < 0.5


def reference_signals(text: str) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = [words[start : start + 3] for start in range(len(words) - 2)]
    repeat_starts = [
        start for start, trigram in enumerate(trigrams) if trigrams.count(trigram) > 1
    ]
    repeated_positions = {
        start + offset for start in repeat_starts for offset in range(3)
    }
    duplicate_lines = sum(line in lines[:index] for index, line in enumerate(lines))
    symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        symbols,
        duplicate_lines,
        len(repeated_positions),
        len(lines),
    )


def test_signals_and_verdicts_match_brute_force(spark):
    rng = np.random.default_rng(4)
    hosts = np.repeat(np.arange(25), np.arange(1, 50, 2))

    def make_page(host: int) -> str:
        words = [
            *random_text(host, 4 + 6 * (host % 4)).split(),
            "é\u00a0",
            "\nx\n",
            "\x0b",
        ]
        return " ".join(rng.choice(words, rng.integers(40, 260))) + "<" * rng.integers(
            12
        )

    rows = [
        (doc_id, make_page(int(host)), f"host{host}.org")
        for doc_id, host in enumerate(hosts)
    ]
    signals = [reference_signals(text) for _, text, _ in rows]
    words, _, symbols, duplicate_lines, repeated_words, lines = np.array(signals).T
    failed = (
        (words < 50)
        | (2 * repeated_words > words)
        | (10 * symbols > words)
        | (2 * duplicate_lines > lines)
    )
    sizes = np.bincount(hosts)
    failures = np.bincount(hosts, failed)
    mean = np.mean(failures / sizes)
    mean_inv_size = np.mean(1 / sizes)
    strength = max(
        2,
        (1 - mean_inv_size)
        / (np.var(failures / sizes) / mean / (1 - mean) - mean_inv_size)
        - 1,
    )
    alpha = failures + mean * strength
    beta = sizes - failures + (1 - mean) * strength
    posterior_std = np.sqrt(alpha * beta / (alpha + beta + 1)) / (alpha + beta)
    rejected = (alpha / (alpha + beta) - 2 * posterior_std > 0.5)[hosts]
    assert (rejected & ~failed).any() and not rejected.all()

    result = with_host_verdicts(with_rule_failures(make_documents(spark, rows)))
    expected = [
        (n, *signals[n], not failed[n] and not rejected[n]) for n in range(len(rows))
    ]
    assert collect_sorted(result, "doc_id", *SIGNALS, "kept") == expected


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    result = with_host_verdicts(with_rule_failures(odd_docs)).collect()
    assert len(result) == len(EDGE_CASE_ROWS)
    assert all(row.kept == (len((row.text or "").split()) >= 50) for row in result)
    assert with_host_verdicts(with_rule_failures(no_docs)).collect() == []


def test_job_matches_reference_sql_and_labels(spark, sample_dir):
    result = queries.document_quality(spark, sample_dir)
    assert_same_table(result, run_corpus_sql(sample_dir, queries_sql.DOCUMENT_QUALITY))
    labeled = result.join(spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id")
    verdicts = collect_sorted(labeled.filter("n_words >= 50"), "kept", "quality")
    assert np.mean([kept == quality for kept, quality in verdicts]) >= 0.99
