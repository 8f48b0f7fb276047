"""Tests for BM25 search against a brute-force reference, and for pruning with term-pair bounds."""

import itertools
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from celldrift.llm import queries, queries_sql
from celldrift.llm.inverted_lists import DOC_TABLE_TERM, Bm25Scorer
from celldrift.llm.lexical_search import SearchIndex, search, write_index
from celldrift.llm.max_score import (
    PostingList,
    top_k_documents,
    build_term_groups,
    intersect_postings,
)
from tests.compare import assert_same_table, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    run_corpus_sql,
)

ROWS = [
    *EDGE_CASE_ROWS,
    *((200 + seed, f"The {random_text(seed, 5 + seed % 90)}") for seed in range(300)),
    *((900 - copy, "the same few words") for copy in range(40)),
]
ITEMS = [
    *enumerate(EDGE_CASE_TEXTS),
    *((50 + seed, f"the {random_text(seed, 1 + seed)}") for seed in range(25)),
    (90, "SAME,same words"),
    (91, "nowhere2be found"),
    (92, "one"),
    (92, "straße"),
    (None, "one"),
]


def make_items_df(spark, items):
    return make_documents(spark, items).withColumnRenamed("doc_id", "item_id")


def extract_terms(text) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall("[0-9a-z\x80-\U0010ffff]+", lowercased)


def reference_impacts(rows) -> list[tuple[int, dict[str, int]]]:
    docs = [
        (i, Counter(extract_terms(text)))
        for i, text in rows
        if i is not None and extract_terms(text)
    ]
    doc_freq = Counter(term for _, counts in docs for term in counts)
    total_terms = sum(counts.total() for _, counts in docs)
    idf = {
        t: math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * doc_freq[t] + 1)))
        for t in doc_freq
    }

    def compute_impacts(counts: Counter) -> dict[str, int]:
        norm = 10 + 90 * counts.total() * len(docs) // total_terms
        return {
            t: idf[t] * (10**9 * tf // (1000 * tf + 8 * norm))
            for t, tf in counts.items()
        }

    return [(doc_id, compute_impacts(counts)) for doc_id, counts in docs]


def brute_force_search(rows, items, k) -> list[tuple]:
    query_terms = defaultdict(set)
    docs = reference_impacts(rows)
    ranked = []
    for item_id, text in items:
        query_terms[item_id].update(extract_terms(text))
    for item_id in sorted(set(query_terms) - {None}):
        scores = [
            (-sum(impacts[t] for t in impacts.keys() & query_terms[item_id]), i)
            for i, impacts in docs
        ]
        top_k = enumerate(sorted(scores)[:k], 1)
        ranked += [
            (item_id, rank, doc_id, -score) for rank, (score, doc_id) in top_k if score
        ]
    return ranked


@pytest.fixture(scope="module")
def index_dir(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("index"))
    docs = make_documents(spark, ROWS)
    workload = make_items_df(spark, ITEMS)
    write_index(docs, workload, path, shard_bytes=20_000, block_terms=3000)
    return path


@pytest.mark.parametrize(("count", "block_terms"), [(10, 10**6), (1, 2000)])
def test_search_matches_brute_force_across_shards(spark, index_dir, count, block_terms):
    index = SearchIndex.open(spark, index_dir)
    assert index.lists.filter(index.lists.term == DOC_TABLE_TERM).count() > 5
    result = search(index, make_items_df(spark, ITEMS), count, block_terms)
    assert collect_sorted(result) == brute_force_search(ROWS, ITEMS, count)


def test_queries_outside_workload_match_brute_force(spark, index_dir):
    items = [(seed, random_text(seed, 12)) for seed in range(500, 520)]
    result = search(SearchIndex.open(spark, index_dir), make_items_df(spark, items), 3)
    assert collect_sorted(result) == brute_force_search(ROWS, items, 3)


def test_term_pairs_store_doc_frequency_and_max_joint_impact(spark, index_dir):
    pairs = SearchIndex.open(spark, index_dir).pairs.selectExpr(
        "*", "length(docs) / 2 AS df"
    )
    max_impacts = collect_sorted(pairs.groupBy("term").agg({"joint_peak": "max"}))
    doc_freq = dict(pairs.groupBy("term").sum("df").collect())
    docs = reference_impacts(ROWS)
    for pair, max_impact in max_impacts[::20]:
        left, right = pair.split(" ")
        joint = [
            impacts[left] + impacts[right]
            for _, impacts in docs
            if left in impacts and right in impacts
        ]
        assert (max_impact, doc_freq[pair]) == (max(joint, default=0), len(joint))
    assert len(max_impacts) > 100


def random_term_lists(
    rng: np.random.Generator, impact_limit: int
) -> dict[str, PostingList]:
    posting_lists = {}
    for doc_freq in sorted(rng.integers(1, 900, 12)):
        docs = np.sort(rng.choice(5000, doc_freq, replace=False))
        impacts = rng.integers(1, impact_limit, doc_freq) * round(
            math.log(5000 / doc_freq)
        )
        posting_lists[f"t{len(posting_lists)}"] = PostingList(
            docs, impacts, int(impacts.max())
        )
    return posting_lists


@pytest.mark.parametrize("most_impact", [3, 1000], ids=["many ties", "few ties"])
def test_pair_bounds_prune_more_postings_without_changing_results(most_impact):
    rng = np.random.default_rng(0)
    postings_read = Counter()
    doc_ids = np.array(random.Random(0).sample(range(10**6), 5000))
    for _ in range(100):
        terms, scores = random_term_lists(rng, most_impact), np.zeros(5000, np.int64)
        for term in terms.values():
            scores[term.docs] += term.impacts
            postings_read["all"] += len(term.docs)
        top_k = np.lexsort((doc_ids, -scores))[:5]
        pairs = {
            (a, b): intersect_postings(terms[a], terms[b])
            for a, b in itertools.pairwise(terms)
        }
        for strategy, indexed_pairs in (("single", {}), ("paired", pairs)):
            hits = top_k_documents(build_term_groups(terms, indexed_pairs), doc_ids, 5)
            assert (hits.doc_ids == doc_ids[top_k]).all() and (
                hits.scores == scores[top_k]
            ).all()
            postings_read[strategy] += hits.postings
    assert postings_read["paired"] <= postings_read["single"] < postings_read["all"]
    assert most_impact == 3 or postings_read["paired"] < postings_read["single"]


def test_length_norms_do_not_overflow_on_large_corpus():
    scorer = Bm25Scorer(n_docs=10**11, n_terms=10**14)
    assert scorer.dampings(np.array([10**9], "<u4")).tolist() == [8 * (10 + 90 * 10**6)]


def test_empty_input_returns_no_rows(spark, no_docs, index_dir, tmp_path):
    items = make_items_df(spark, ITEMS[-3:])
    assert search(write_index(no_docs, items, str(tmp_path)), items).collect() == []
    assert (
        search(SearchIndex.open(spark, index_dir), make_items_df(spark, [])).collect()
        == []
    )


def test_opening_incomplete_index_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        SearchIndex.open(spark, str(tmp_path))


def test_ranked_documents_matches_reference_sql(spark, sample_dir):
    expected = run_corpus_sql(sample_dir, queries_sql.RANKED_DOCUMENTS)
    assert assert_same_table(queries.ranked_documents(spark, sample_dir), expected) > 0
