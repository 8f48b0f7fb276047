"""Test the multi-index and near-duplicate vector detection against brute-force results."""

import numpy as np
import pyarrow as pa
import pytest

from celldrift.llm import vector_dedup
from celldrift.llm.multi_index import MultiIndex, normalize_rows
from celldrift.llm.vector_dedup import IndexSettings, link_vectors, measure_recall
from celldrift.llm.vector_screen import (
    MIN_ZONES,
    NO_ZONE,
    quantize_int8,
    may_link,
    plan_zones,
)
from tests.compare import collect_sorted
from tests.llm.corpus import reference_components, with_clashing_columns


def rotate_to_cosines(vectors, cosines, rng):
    """Rotate each unit vector in a random direction to exactly the given cosine similarity."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_rows(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal


def make_embeddings(spark, ids, vectors, element_type=pa.float32()):
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(list(vectors), pa.list_(element_type)),
    }
    return with_clashing_columns(spark.createDataFrame(pa.table(columns)).coalesce(3))


@pytest.fixture(scope="module")
def cloud() -> np.ndarray:
    """Return pairs on both sides of the threshold, a large cluster with a dense core, and scaled copies."""
    rng = np.random.default_rng(0)
    base_vectors = normalize_rows(rng.standard_normal((900, 32)))
    neighbors = rotate_to_cosines(base_vectors, rng.uniform(0.94, 0.97, 900), rng)
    cluster = rotate_to_cosines(
        np.tile(base_vectors[0], (300, 1)), rng.uniform(0.96, 1, 300), rng
    )
    vectors = np.vstack(
        [base_vectors, neighbors, cluster, base_vectors[:20], 3 * base_vectors[:20]]
    )
    return rng.permutation(vectors).astype(np.float32)


@pytest.fixture(scope="module")
def true_links(cloud) -> np.ndarray:
    vectors = cloud.astype(np.float64)
    norms = np.linalg.norm(vectors, axis=1)
    return (vectors @ vectors.T / np.outer(norms, norms) >= 0.95) & ~np.eye(
        len(cloud), dtype=bool
    )


def test_traversal_probes_exactly_the_cells_within_slack_nearest_first(cloud):
    vectors = normalize_rows(cloud)
    index = MultiIndex.fit(vectors, cells=100, threshold=0.95, recall=0.99)
    cells, counts = index.visits(vectors[:50])
    assert len(index.pivots) >= 1 and 1 < counts.mean() < 20
    centroids = np.array(
        [[*a, *b] for a in index.codebooks[0] for b in index.codebooks[1]]
    )
    for vector, probed_cells in zip(vectors, np.split(cells, counts.cumsum()[:-1])):
        distances = ((centroids - vector) ** 2).sum(axis=1)
        expected_count = (distances <= distances.min() + index.slack).sum()
        assert probed_cells.tolist() == distances.argsort()[:expected_count].tolist()


def test_sampled_index_has_high_recall_and_no_false_positives(spark, cloud, true_links):
    vectors_df = make_embeddings(spark, range(len(cloud)), cloud)
    settings = IndexSettings(
        sample_rows=500, cell_rows=10, tile_queries=100, tile_residents=50
    )
    linked_df = link_vectors(vectors_df, settings=settings)
    link_counts = np.array(collect_sorted(linked_df, "vec_id", "n_links"))[:, 1]
    assert (link_counts <= true_links.sum(axis=1)).all()
    assert link_counts[true_links.sum(axis=1) == 1].mean() >= 0.97
    recall = measure_recall(vectors_df, linked_df, queries=len(cloud))
    assert recall == link_counts.sum() / true_links.sum() >= 0.99


def test_probing_every_cell_matches_brute_force(spark, cloud, true_links):
    settings = IndexSettings(recall=1.0, tile_queries=700, tile_residents=100)
    linked_df = link_vectors(
        make_embeddings(spark, range(len(cloud)), cloud), settings=settings
    )
    components = reference_components(
        range(len(cloud)), np.argwhere(np.triu(true_links)).tolist()
    )
    degrees = true_links.sum(axis=1)
    assert collect_sorted(linked_df) == [
        (i, degrees[i], c, i == c) for i, c in sorted(components.items())
    ]


@pytest.mark.parametrize("length", [2, 64, 3000])
def test_quantization_has_no_false_negatives_at_threshold(length):
    rng = np.random.default_rng(length)
    vectors = normalize_rows(rng.standard_cauchy((300, length)))
    neighbors = rotate_to_cosines(vectors, np.full(300, 0.95), rng)
    assert (
        may_link(quantize_int8(np.vstack([vectors, neighbors])), 300, 0.95)
        .diagonal()
        .all()
    )


def test_zones_are_balanced_and_exclude_unprobed_cells():
    probe_counts = np.random.default_rng(0).integers(0, 50, (37, 50))
    zones = plan_zones(probe_counts, 64)
    loads = probe_counts.ravel()
    assert ((zones == NO_ZONE) == (loads == 0)).all()
    assert (
        np.bincount(zones[loads > 0], loads[loads > 0]).max()
        < loads.sum() / MIN_ZONES + 50
    )


@pytest.fixture
def compared_pairs(monkeypatch) -> list[int]:
    """Record the number of pairs that each search compares at full precision."""
    pair_counts = []
    original_tiles = vector_dedup._tiles

    def tiles_spy(*args):
        tiles_df = original_tiles(*args)
        sizes_df = tiles_df.groupBy("tile").pivot("resides", [True, False]).count()
        pair_counts.append(
            sum(n_indexed * n_queries for _, n_indexed, n_queries in sizes_df.collect())
        )
        return tiles_df

    monkeypatch.setattr(vector_dedup, "_tiles", tiles_spy)
    return pair_counts


def test_only_candidates_are_compared_exactly_and_threshold_is_inclusive(
    spark, compared_pairs
):
    threshold_pair = np.pad([[1, 0, 0, 0, 0], [19, 5, 3, 2, 1]], ((0, 0), (0, 27)))
    vectors = np.vstack(
        [threshold_pair, np.random.default_rng(1).standard_normal((2000, 32))]
    )
    linked_df = link_vectors(
        make_embeddings(spark, range(2002), vectors), settings=IndexSettings(recall=1)
    )
    assert collect_sorted(linked_df.filter("n_links > 0")) == [
        (0, 1, 0, True),
        (1, 1, 0, False),
    ]
    assert compared_pairs == [4]


def test_dense_cluster_missed_by_sample_is_not_compared_pairwise(spark, compared_pairs):
    rng = np.random.default_rng(2)
    base_vectors = normalize_rows(rng.standard_normal((100, 32)))
    cluster = rotate_to_cosines(
        np.tile(base_vectors[0], (4000, 1)), rng.uniform(0.995, 1, 4000), rng
    )
    vectors_df = make_embeddings(spark, range(4100), np.vstack([base_vectors, cluster]))
    linked_df = link_vectors(
        vectors_df, settings=IndexSettings(sample_rows=15, tile_residents=200)
    )
    assert collect_sorted(linked_df.groupBy("n_links").count()) == [
        (0, 99),
        (4000, 4001),
    ]
    assert compared_pairs[0] <= 2 * 100 * 4100


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0, 0.0],
        [1.0, None, 0.0],
        [np.nan, 1.0, 1.0],
        [-np.inf, 1.0, 1.0],
    ]
    rows = [(1, [1.0, 0.0, 0.0]), (1, [1.0, 0.0, 0.0]), (2, [1e300, 1e299, 0.0])]
    rows += [(3, [1e-300, 0.0, 0.0]), (4, [-1.0, 0.0, 0.0]), (5, [1.0]), (6, [2.0])]
    rows += [*enumerate(invalid_vectors * 2, start=10), (None, [1.0, 0.0, 0.0])]
    assert collect_sorted(
        link_vectors(make_embeddings(spark, *zip(*rows), pa.float64()))
    ) == [
        *[(1, 3, 1, True), (1, 3, 1, True), (2, 3, 1, False), (3, 3, 1, False)],
        *[(4, 0, 4, True), (5, 1, 5, True), (6, 1, 5, False)],
        *[(vec_id, 0, vec_id, True) for vec_id in range(10, 22)],
        (None, 0, None, True),
    ]


@pytest.mark.parametrize("rows", [0, 1])
def test_handles_empty_and_single_row_input(spark, rows):
    vectors_df = make_embeddings(spark, [7] * rows, [[1.0, 2.0]] * rows)
    linked_df = link_vectors(vectors_df)
    assert (
        collect_sorted(linked_df) == [(7, 0, 7, True)] * rows
        and measure_recall(vectors_df, linked_df) == 1
    )
