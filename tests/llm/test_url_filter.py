"""Tests for rule-based URL filtering. All URLs are synthetic."""

import random

import pytest

from celldrift.llm import queries, queries_sql
from celldrift.llm.url_filter import classify_urls
from celldrift.operators import joins
from tests.compare import assert_same_table, collect_sorted
from tests.llm.corpus import run_corpus_sql, with_clashing_columns


@pytest.fixture
def judge(spark):
    def run(urls, rules=tuple(queries.URL_RULES.items()), **options):
        pages_df = with_clashing_columns(
            spark.createDataFrame(list(urls), "page_id long, url string")
        )
        rules_df = spark.createDataFrame(list(rules), "rule string, verdict string")
        return classify_urls(pages_df, rules_df, **options)

    return run


def test_parses_host_and_path_and_applies_longest_matching_rule(judge):
    expected = {
        "http://A.Example.NET/en/x?y#z": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://internet/": ("internet", "/", None, "allow"),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "http://É.org/fr/\n://b.net/": ("É.org", "/fr/\n://b.net/", "org/fr/", "allow"),
        "http://a.com?x=/de/": ("a.com", "", None, "allow"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    actual = collect_sorted(judge(enumerate(expected)))
    assert [row[1:5] for row in actual] == list(expected.values())


def test_obfuscated_hosts_get_verdict_of_canonical_form(judge):
    urls = [
        "x://a.net",
        "x://a.net.:80/",
        "x://me@example.com//de/",
        "x://a.net@example.org/",
    ]
    actual = collect_sorted(
        judge(enumerate(urls)), "page_id", "rule", "verdict", "canonical_rule"
    )
    assert [row[1:] for row in actual] == [
        (None, "block", "net/"),
        (None, "block", "net/"),
        (None, "block", "example.com/de/"),
        (None, "allow", None),
    ]


def test_large_rule_list_with_hash_collisions_matches_brute_force(judge, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", -1)
    rng = random.Random(0)

    def random_host_and_path(max_labels, max_path_chars):
        host = ".".join(rng.choices("abcde", k=rng.randint(1, max_labels)))
        return host, "/" + "".join(rng.choices("xyz", k=rng.randint(1, max_path_chars)))

    rules = [
        (*random_host_and_path(3, 3), rng.choice(["allow", "block"]))
        for _ in range(400)
    ]
    pages = [random_host_and_path(4, 5) for _ in range(300)]
    expected = []
    for host, path in pages:
        matches = [
            (len(suffix + prefix), verdict, suffix + prefix)
            for suffix, prefix, verdict in rules
            if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
        ]
        expected.append(max(matches, default=(0, "block", None))[1:])
    result_df = judge(
        enumerate(f"http://{host}{path}" for host, path in pages),
        [(host.upper() + path, verdict) for host, path, verdict in rules],
        default="block",
        prefix_bytes=1,
    )
    assert [
        row[1:] for row in collect_sorted(result_df, "page_id", "verdict", "rule")
    ] == expected


def test_handles_edge_case_pages_and_rules(judge):
    long_url = f"http://{'a.' * 20_000}net{'/b' * 20_000}"
    pages = [(1, long_url), (2, "x://a.org/"), (2, "x://a.org/"), (None, "x://net/")]
    rules = [("net", "block"), (None, "block"), ("/", "block"), ("org/", None)]
    verdicts = collect_sorted(judge(pages, rules), "page_id", "verdict")
    assert verdicts == [(1, "block"), (2, "allow"), (2, "allow"), (None, "block")]
    assert collect_sorted(judge(pages, []), "verdict") == [("allow",)] * 4
    assert judge([]).collect() == []


@pytest.mark.parametrize("partitions", [1, 4])
def test_preserves_duplicate_pages(spark, partitions):
    url_expr = "if(id < 50, 'x://example.net/en/a', 'x://b.net/') AS url"
    pages_df = spark.range(0, 80, 1, partitions).selectExpr("7L AS page_id", url_expr)
    rules_df = spark.createDataFrame(
        [*queries.URL_RULES.items()] * 2, "rule string, verdict string"
    )
    verdicts = collect_sorted(classify_urls(pages_df, rules_df), "verdict")
    assert verdicts == [("allow",)] * 50 + [("block",)] * 30


def test_job_matches_reference_sql_without_python_udfs_or_reading_html(
    spark, sample_dir, capsys
):
    result_df = queries.page_verdicts(spark, sample_dir)
    assert (
        assert_same_table(
            result_df, run_corpus_sql(sample_dir, queries_sql.PAGE_VERDICTS)
        )
        > 0
    )
    result_df.explain()
    plan = capsys.readouterr().out
    assert not any(
        term in plan for term in ("Python", "Arrow", "RDD", "NestedLoop", "html")
    )
