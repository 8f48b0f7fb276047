"""Tests for the Jaccard similarity join and connected components, using brute-force references."""

import itertools
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, sequence, size

from celldrift.llm import jaccard_join, queries, queries_sql
from celldrift.llm.jaccard_join import (
    drop_near_duplicates,
    link_documents,
    choose_size_boundary,
)
from celldrift.llm.links import connected_components
from celldrift.llm.shingle_sets import Similarity
from celldrift.llm.staging import working_tables
from tests.compare import assert_same_table, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    reference_components,
    make_documents,
    replace_words,
    random_text,
    run_corpus_sql,
)


def make_overlapping_rows() -> list[tuple]:
    """Build edge cases, a large loose cluster, a chain, shared boilerplate and short overlapping texts."""
    rng = random.Random(0)
    chain_words = random_text(20, 200).split()
    texts = [
        random_text(10, 150),
        *(replace_words(random_text(10, 150), seed, seed % 7) for seed in range(90)),
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 100, 5)]
    texts += [" ".join(chain_words[:end]).upper() for end in range(1, 45)]
    texts += [
        f"{random_text(30, 60)} {random_text(seed, seed % 15)}"
        for seed in range(40, 80)
    ]
    texts += [" ".join(rng.choices("abcdef", k=rng.randint(1, 9))) for _ in range(120)]
    return [*EDGE_CASE_ROWS, *zip(rng.sample(range(1000, 9000), len(texts)), texts)]


def brute_force_clusters(rows, similarity) -> Counter:
    shingle_sets = []
    for _, text in rows:
        words = re.findall(
            r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        )
        starts = range(max(len(words) - similarity.shingle_words + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + similarity.shingle_words]) for start in starts}
        )
    valid_indices = [
        index
        for index, row in enumerate(rows)
        if row[0] is not None and shingle_sets[index]
    ]
    edges = [
        (a, b)
        for a, b in itertools.combinations(valid_indices, 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b])) * 100
        >= similarity.percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    ids = [doc_id for doc_id, _ in rows]
    components = reference_components(ids, [(ids[a], ids[b]) for a, b in edges])
    degree = Counter(itertools.chain(*edges))
    return Counter(
        (doc_id, len(shingle_sets[n]), components[doc_id], degree[n])
        for n, doc_id in enumerate(ids)
    )


@pytest.mark.parametrize(
    ("similarity", "boundary"),
    [(Similarity(4, 85), 0), (Similarity(5, 80), 30), (Similarity(2, 50), 10**6)],
    ids=["all large", "both kinds", "all small"],
)
def test_links_and_components_match_brute_force(spark, similarity, boundary):
    rows = make_overlapping_rows()
    linked = link_documents(
        make_documents(spark, rows), similarity, boundary=boundary, block_sets=8
    )
    assert Counter(map(tuple, linked.collect())) == brute_force_clusters(
        rows, similarity
    )


def test_dedup_keeps_min_id_per_component_and_preserves_columns(spark):
    rows = [
        *make_overlapping_rows(),
        (999, replace_words(random_text(1, 40_000), 0, 100)),
    ]
    docs = make_documents(spark, rows)
    deduplicated = drop_near_duplicates(docs, block_sets=8)
    component_ids = {
        component for _, _, component, _ in brute_force_clusters(rows, Similarity())
    }
    assert deduplicated.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated.collect()) == Counter(
        [*component_ids, None]
    )


def test_highly_similar_docs_are_counted_without_pairwise_verification(
    spark, monkeypatch
):
    candidate_counts = []
    original_verified = jaccard_join._verified

    def spy(sets, candidates, similarity):
        candidate_counts.append(candidates.count())
        return original_verified(sets, candidates, similarity)

    monkeypatch.setattr(jaccard_join, "_verified", spy)
    rows = [(n, f"{random_text(1, 200)} pair{n // 2} a b own{n}") for n in range(600)]
    linked = link_documents(make_documents(spark, rows))
    assert set(collect_sorted(linked, "component_id", "n_links")) == {
        (0, 599)
    } and candidate_counts == [0]


def test_size_boundary_is_at_enumeration_break_even_point(spark):
    def compute_boundary(num_blocks: int, clique_expr: str = "bigint(NULL)") -> int:
        sets = spark.range(200).selectExpr(
            f"id % {num_blocks} AS block",
            f"{clique_expr} AS clique",
            "explode(array(10, 30, 1000)) AS n_shingles",
        )
        shared_shingles = sequence(lit(1), "n_shingles")
        return choose_size_boundary(
            sets.withColumn("shared", shared_shingles), Similarity()
        )

    assert [compute_boundary(num_blocks) for num_blocks in (1, 3, 200)] == [0, 10, 30]
    assert compute_boundary(200, clique_expr="7L") == 0


def test_signature_count_scales_linearly_with_near_duplicates_of_long_text(
    spark, monkeypatch
):
    signature_counts = []
    original_visits = jaccard_join._visits

    def spy(sets, similarity, boundary, materialize):
        signatures = jaccard_join._signatures(similarity, boundary)
        signature_counts.append(sets.agg(F.sum(size(signatures))).first()[0])
        return original_visits(sets, similarity, boundary, materialize)

    monkeypatch.setattr(jaccard_join, "_visits", spy)
    text = random_text(1, 2000)
    for num_docs in (100, 500):
        docs = make_documents(spark, [(n, f"{text} own{n}") for n in range(num_docs)])
        assert set(collect_sorted(link_documents(docs), "component_id", "n_links")) == {
            (0, num_docs - 1)
        }
    assert signature_counts[1] == 5 * signature_counts[0]


def test_small_sets_of_common_words_use_enumeration(spark, caplog):
    rng = random.Random(1)
    words = random_text(5, 40).split()
    similarity = Similarity(1, 75)
    rows = [(n, " ".join(rng.sample(words, rng.randint(4, 8)))) for n in range(900)]
    with caplog.at_level("INFO", jaccard_join.__name__):
        linked = link_documents(make_documents(spark, rows), similarity, block_sets=8)
    assert "Sets of up to 8 shingles enumerate" in caplog.text
    assert Counter(map(tuple, linked.collect())) == brute_force_clusters(
        rows, similarity
    )


def test_empty_input_returns_no_rows(no_docs):
    assert drop_near_duplicates(no_docs).collect() == []


def test_connected_components_on_shuffled_chain_and_star_graph(spark):
    nodes = random.Random(0).sample(range(60), 60)
    edges = [*zip(nodes, nodes[1:]), *((200, leaf) for leaf in range(100, 130))]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "node long, root long"
    )
    expected = reference_components(set(itertools.chain(*edges)), edges)
    with working_tables(spark) as materialize:
        actual = dict(connected_components(edges_df, materialize).collect())
    assert actual | {0: 0, 100: 100} == expected


def test_job_matches_reference_sql(spark, sample_dir):
    expected = run_corpus_sql(sample_dir, queries_sql.SIMILAR_DOCUMENTS)
    assert assert_same_table(queries.similar_documents(spark, sample_dir), expected) > 0
