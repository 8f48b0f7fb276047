"""Near-duplicate detection for embeddings, using an inverted multi-index and exact verification.

Each distinct vector is a *resident* of its nearest cell (its home cell) and a *query* in every cell
it probes. A screening pass over quantized vectors first prunes probes that cannot produce a link.
For the remaining probes, and in hot (``crowded``) cells, queries and residents are compared at full
precision in tiles of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    exists,
    explode,
    expr,
    forall,
    inline,
    isnotnull,
    lit,
    mode,
    pmod,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from celldrift.llm import links
from celldrift.llm.multi_index import (
    MAX_PIVOTS,
    MultiIndex,
    find_dense_clusters,
    normalize_rows,
)
from celldrift.llm.relations import bounded_sample
from celldrift.llm.staging import Store, stored, working_tables
from celldrift.llm.vector_screen import find_candidate_probes, plan_zones
from celldrift.operators.joins import lookup_join

_MIN_CELLS = 16
_NO_CLIQUE = -1
_ROUTING_BATCH_SIZE = 1024
_HOT_CELL_SAMPLE_SIZE = 512


@dataclass(frozen=True)
class IndexSettings:
    """Tuning parameters for the multi-index.

    The index is trained on at most ``sample_rows`` distinct vectors and then applied to all of
    them. ``recall`` is the target for pairs exactly at the threshold; more similar pairs have
    higher recall. The grid has one cell per ``cell_rows`` vectors, capped so that the sample has 16
    rows per centroid. A cell is hot if its residents exceed one tile or its queries exceed eight.
    """

    recall: float = 0.995
    sample_rows: int = 2**15
    cell_rows: int = 128
    tile_queries: int = 2048
    tile_residents: int = 1024


def _to_unit_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors of equal dimension to a matrix of L2-normalised rows."""
    return normalize_rows(pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1))


def _is_valid_vector() -> Column:
    is_finite = forall("embedding", lambda x: coalesce(F.abs(x) < np.inf, lit(False)))
    return isnotnull("vec_id") & is_finite & exists("embedding", lambda x: x != 0)


def _pad_or_truncate(dim: int) -> Column:
    """Zero-pad or truncate the embedding to the index width: ``dim`` rounded up to be even."""
    width = dim + dim % 2
    return F.slice(concat("embedding", array_repeat(lit(0.0), width)), 1, width)


def _assign_probe_cells(classes: DataFrame, index: MultiIndex, dim: int) -> DataFrame:
    """Add each class's probe cells (``visits``), ``clique`` and dimension check (``is_usual``)."""

    def route_batch(vectors: np.ndarray) -> pa.Array:
        cells, counts = index.visits(vectors)
        probes = pa.ListArray.from_arrays(np.append(0, counts.cumsum()), cells)
        return pa.StructArray.from_arrays(
            [probes, index.cliques(vectors)], ["visits", "clique"]
        )

    @arrow_udf("visits array<long>, clique long")
    def route_vectors(vectors: pa.Array) -> pa.Array:
        batches = np.split(
            _to_unit_matrix(vectors),
            range(_ROUTING_BATCH_SIZE, len(vectors), _ROUTING_BATCH_SIZE),
        )
        return pa.concat_arrays([route_batch(batch) for batch in batches])

    has_index_dim = (size("embedding") == dim).alias("is_usual")
    routed = classes.select(
        "*", has_index_dim, inline(array(route_vectors(_pad_or_truncate(dim))))
    )
    return routed.withColumn("clique", when(col("is_usual"), col("clique")))


def _with_hot_cell_cliques(
    routed: DataFrame, crowded: DataFrame, min_similarity: float, store: Store
) -> DataFrame:
    """Assign cliques to dense clusters that the index's training sample missed.

    Pivots are selected from a sample of each hot cell's residents. A vector is assigned to a nearby
    pivot in the most populated cell it probes, so a cluster spanning cells still forms one clique.
    """

    def find_pivots(cell: pa.Table) -> pa.Table:
        pivots, _ = find_dense_clusters(
            _to_unit_matrix(cell.sort_by("first_id")["embedding"]), min_similarity
        )
        clique_ids = (cell["grid_cell"][0].as_py() + 2) * MAX_PIVOTS - np.arange(
            len(pivots)
        )
        pivot_rows = cell.select(["grid_cell", "residents"])[: len(pivots)]
        pivots = pa.array(list(pivots), pa.list_(pa.float64()))
        return pivot_rows.append_column("no", [clique_ids]).append_column(
            "pivot", pivots
        )

    @arrow_udf("boolean")
    def is_similar(vectors: pa.Array, pivots: pa.Array) -> pa.Array:
        return pa.array(
            (_to_unit_matrix(vectors) * _to_unit_matrix(pivots)).sum(axis=1)
            >= min_similarity
        )

    unassigned = routed.filter("is_usual AND clique IS NULL")
    unassigned = unassigned.select("*", posexplode("visits").alias("step", "grid_cell"))
    pivots = store(
        lookup_join(
            unassigned.filter("step = 0"), crowded, "grid_cell", spread_by="class_no"
        )
        .filter(pmod(xxhash64("content"), "residents") < _HOT_CELL_SAMPLE_SIZE)
        .select("grid_cell", "residents", "first_id", "embedding")
        .groupBy("grid_cell")
        .applyInArrow(
            find_pivots, "grid_cell long, residents long, no long, pivot array<double>"
        )
    )
    if pivots.isEmpty():
        return routed
    candidates = lookup_join(unassigned, pivots, "grid_cell", spread_by="class_no")
    matches = candidates.filter(is_similar("embedding", "pivot")).groupBy("class_no")
    assignments = store(matches.agg(F.max(struct("residents", "no"))["no"].alias("no")))
    joined = lookup_join(routed, assignments, "class_no", "left")
    return store(joined.withColumn("clique", coalesce("clique", "no")).drop("no"))


def _tiles(shortlisted: DataFrame, settings: IndexSettings, store: Store) -> DataFrame:
    """Replicate each class to each ``tile`` of its ``cells`` where it is a query or a resident.

    Each cell has one *bucket* per clique. All bucket pairs in a cell are compared block by block,
    except that a clique is never compared with itself.
    """
    entries = shortlisted.withColumn("grid_cell", explode("cells"))
    is_home_cell = col("grid_cell") == col("visits")[0]
    cell = struct(size("embedding").alias("length"), "grid_cell").alias("cell")
    bucket = struct(cell, coalesce("clique", lit(_NO_CLIQUE)).alias("clique"))
    entries = entries.withColumn("bucket", bucket)
    block_counts = entries.groupBy("bucket").agg(
        ceil(count("*") / settings.tile_queries).alias("query_blocks"),
        ceil(count_if(is_home_cell) / settings.tile_residents).alias("resident_blocks"),
    )
    queries, residents = (
        block_counts.select(
            "bucket.cell", col("bucket").alias(f"{role}_bucket"), f"{role}_blocks"
        )
        for role in ("query", "resident")
    )
    bucket_pairs = store(
        queries.join(residents.filter("resident_blocks > 0"), "cell").filter(
            f"query_bucket.clique != resident_bucket.clique OR query_bucket.clique = {_NO_CLIQUE}"
        )
    )

    def assign_tiles(members: DataFrame, role: str, other_role: str) -> DataFrame:
        keyed_pairs = bucket_pairs.withColumn("bucket", col(f"{role}_bucket"))
        tile = struct(
            "query_bucket", "resident_bucket.clique", "query_block", "resident_block"
        )
        return (
            lookup_join(members, keyed_pairs, "bucket", spread_by="class_no")
            .withColumn(
                f"{role}_block", pmod(xxhash64("content"), col(f"{role}_blocks"))
            )
            .withColumn(
                f"{other_role}_block",
                explode(expr(f"sequence(0, {other_role}_blocks - 1)")),
            )
            .withColumns({"tile": tile, "resides": lit(role == "resident")})
            .select("tile", "resides", *links.CLASS_COLUMNS, "embedding", "visits")
        )

    home_entries = entries.filter(is_home_cell)
    return assign_tiles(entries, "query", "resident").union(
        assign_tiles(home_entries, "resident", "query")
    )


def _verify_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Find and summarise a tile's links, counting each once per endpoint across all tiles."""
    vectors = _to_unit_matrix(tile["embedding"])
    class_ids = tile["class_no"].to_numpy()
    is_resident = tile["resides"].to_numpy()
    queries = np.flatnonzero(~is_resident)
    residents = np.flatnonzero(is_resident)
    is_similar = vectors[queries] @ vectors[residents].T >= threshold
    query_idx, resident_idx = np.nonzero(
        is_similar & (class_ids[queries, None] != class_ids[residents])
    )
    query_idx = queries[query_idx]
    resident_idx = residents[resident_idx]
    # Always count a link for the query. To avoid double counting, count it for the resident only
    # if the resident does not probe the query's home cell.
    probes = tile["visits"].combine_chunks()
    home_cells = pc.list_element(probes, 0).to_numpy()
    probe_keys = (
        probes.flatten().to_numpy() * len(tile)
        + pc.list_parent_indices(probes).to_numpy()
    )
    is_one_way = ~np.isin(home_cells[query_idx] * len(tile) + resident_idx, probe_keys)
    return links.summarize_tile_links(
        tile,
        np.append(query_idx, resident_idx[is_one_way]),
        np.append(resident_idx, query_idx[is_one_way]),
    )


def _find_links(
    classes: DataFrame, threshold: float, settings: IndexSettings, store: Store
) -> DataFrame:
    """Fit the index, screen the probes of all classes, and verify the remaining candidates.

    The driver holds the sample and one count per grid cell. The sample size bounds the grid size.
    """
    n_classes, dim = classes.agg(count("*"), mode(size("embedding"), True)).first()
    if not n_classes:
        return classes.sparkSession.createDataFrame([], links.LINK_RESULT_SCHEMA)
    sample = bounded_sample(classes, "content", settings.sample_rows)
    sample = _to_unit_matrix(sample.select(_pad_or_truncate(dim)).toArrow()[0])
    n_cells = max(
        _MIN_CELLS, min(n_classes // settings.cell_rows, (len(sample) // 16) ** 2)
    )
    index = MultiIndex.fit(sample, n_cells, threshold, settings.recall)
    routed = store(_assign_probe_cells(classes, index, dim))

    probes = routed.selectExpr(
        "class_no", "is_usual", "posexplode(visits) AS (step, grid_cell)"
    )
    cell_loads = count("*").alias("visitors"), count_if(col("step") == 0).alias(
        "residents"
    )
    cell_loads = store(probes.groupBy("grid_cell").agg(*cell_loads))
    is_hot = f"residents > {settings.tile_residents} OR visitors > {8 * settings.tile_queries}"
    hot_cells = cell_loads.filter(is_hot)
    normal_cells = cell_loads.filter(f"NOT ({is_hot})").toArrow()
    probe_counts = np.zeros([len(codebook) for codebook in index.codebooks], np.int64)
    probe_counts.put(
        normal_cells["grid_cell"].to_numpy(), normal_cells["visitors"].to_numpy()
    )
    routed = _with_hot_cell_cliques(routed, hot_cells, index.closeness, store)

    candidates = find_candidate_probes(
        routed.filter("is_usual"), plan_zones(probe_counts, dim), threshold
    )
    hot_probes = lookup_join(
        probes, hot_cells, "grid_cell", "left_semi", spread_by="class_no"
    )
    unscreened = hot_probes.unionByName(probes.filter("NOT is_usual")).select(
        candidates.columns
    )
    shortlist = candidates.union(unscreened).groupBy("class_no")
    shortlist = store(shortlist.agg(collect_set("grid_cell").alias("cells")))
    tiles = _tiles(
        store(lookup_join(routed, shortlist, "class_no")), settings, store
    ).groupBy("tile")
    verified = tiles.applyInArrow(
        lambda tile: _verify_tile(tile, threshold), links.LINK_RESULT_SCHEMA
    )
    return verified.union(links.summarize_clique_links(routed))


def link_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Link near-duplicates and return ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    The input needs ``vec_id`` and ``embedding`` columns. Two vectors are linked if their cosine
    similarity, in double precision, is greater than or equal to ``threshold``. The index may miss
    links (see :func:`measure_recall`) but has no false positives. ``component_id`` is the smallest
    id in the connected component, and that vector is kept. Links between exact duplicates, or in
    the dense core of a large near-duplicate cluster, are counted without pairwise comparison.

    Null, empty and zero vectors, and those with a null or non-finite element, have no links. A row
    with a null id also has no links; it is kept, with a null component. Vectors of different
    dimensions are never linked. Each input row produces one output row, and repeated rows are
    linked as exact duplicates. Other columns are ignored, and empty input returns no rows.
    """
    digest = struct(*(xxhash64(lit(seed), "embedding") for seed in (1, 2)))
    rows = vectors.select(
        col("vec_id").cast("long").alias("id"),
        when(_is_valid_vector(), digest).alias("content"),
        "embedding",
    )
    with working_tables(vectors.sparkSession) as store:
        classes = store(links.build_equivalence_classes(rows, "embedding"))
        link_results = _find_links(classes, threshold, settings, store)
        labelled = links.assign_components(
            store(rows.drop("embedding")), classes, link_results, store
        )
        is_kept = col("id").eqNullSafe(col("component_id")).alias("kept")
        result = labelled.select(
            col("id").alias("vec_id"), "n_links", "component_id", is_kept
        )
        return stored(result, "similar-vectors")


def measure_recall(
    vectors: DataFrame, linked: DataFrame, threshold: float = 0.95, queries: int = 1000
) -> float:
    """Estimate the recall of a :func:`link_vectors` result on a sample of ``queries`` vectors.

    Ground truth comes from comparing the sample with all rows by brute force. Returns 1.0 if the
    sample has no true links.
    """
    valid_vectors = vectors.filter(_is_valid_vector()).select("vec_id", "embedding")
    sample = (
        bounded_sample(valid_vectors, "vec_id", queries)
        .dropDuplicates(["vec_id"])
        .toArrow()
    )
    query_vectors = sample["embedding"].combine_chunks()

    def filter_by_dim(vectors: pa.Array, dim: int) -> pa.Array:
        return vectors.filter(pc.equal(pc.list_value_length(vectors), dim))

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dim in pc.unique(pc.list_value_length(query_vectors)):
                if len(rows := filter_by_dim(batch["embedding"], dim)):
                    cosines = (
                        _to_unit_matrix(filter_by_dim(query_vectors, dim))
                        @ _to_unit_matrix(rows).T
                    )
                    yield pa.record_batch({"close": [(cosines >= threshold).sum()]})

    n_matches = (
        valid_vectors.mapInArrow(count_matches, "close long")
        .agg(F.sum("close"))
        .first()[0]
        or 0
    )
    query_results = linked.filter(
        col("vec_id").isin(sample["vec_id"].to_pylist())
    ).distinct()
    n_true_links = n_matches - len(query_vectors)
    return (
        query_results.agg(F.sum("n_links")).first()[0] / n_true_links
        if n_true_links > 0
        else 1.0
    )
