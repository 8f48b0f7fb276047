"""Compute each row's link count and connected component from links between similar rows.

Rows with equal ``content`` form an *equivalence class*, which is compared once on behalf of all its
duplicates. Classes are compared in bounded *tiles*. Instead of emitting pairs, a tile emits one
*link summary* per class: the number of rows it links to and the smallest id reachable in that tile.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    monotonically_increasing_id,
    posexplode,
)

from celldrift.llm.relations import salted_left_join
from celldrift.llm.staging import Store

CLASS_COLUMNS = ("class_no", "first_id", "copies")
LINK_RESULT_SCHEMA = "class_no long, first_id long, links long, root long"


def build_equivalence_classes(rows: DataFrame, *payload_cols: str) -> DataFrame:
    """Return one row per distinct non-null ``content``, with its ``CLASS_COLUMNS``.

    The caller must materialize the result, because ``class_no`` is nondeterministic.
    """
    grouped = rows.filter(isnotnull("content")).groupBy("content")
    return grouped.agg(
        F.min("id").alias("first_id"),
        count("*").alias("copies"),
        *(any_value(name).alias(name) for name in payload_cols),
    ).withColumn("class_no", monotonically_increasing_id())


def _find_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, given edges ``(left, right)``."""
    root = np.arange(num_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]
        left, right = root[left], root[right]
        left, right = left[left != right], right[left != right]
    return root


def summarize_tile_links(
    tile: pa.Table, left: np.ndarray, right: np.ndarray
) -> pa.Table:
    """Summarize a tile's links, counting each ``(left, right)`` pair for its ``left`` row only."""
    first_ids = tile["first_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    ids, node = np.unique(first_ids, return_inverse=True)
    root = ids[_find_roots(len(ids), node[left], node[right])[node]]
    links = np.bincount(left, copies[right], len(tile)).astype(np.int64)
    columns = {
        "class_no": tile["class_no"],
        "first_id": first_ids,
        "links": links,
        "root": root,
    }
    return pa.table(columns).filter((links > 0) | (root != first_ids))


def summarize_clique_links(classes: DataFrame) -> DataFrame:
    """Summarize links among classes in the same ``clique``, which are all known to be linked."""
    members = classes.filter(isnotnull("clique")).select(*CLASS_COLUMNS, "clique")
    totals = members.groupBy("clique").agg(
        F.sum("copies").alias("rows"), F.min("first_id").alias("root")
    )
    return salted_left_join(members, totals, "clique", "class_no").select(
        "class_no", "first_id", (col("rows") - col("copies")).alias("links"), "root"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every ``node`` has exactly one ``root`` and is not itself a root."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("side", "id"))
    counts = endpoints.groupBy("id").agg(
        F.min("side").alias("side"), count("*").alias("edges")
    )
    return counts.filter("side = 0 AND edges > 1").isEmpty()


def connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """Map each ``node`` to its component's smallest id, given edges to a smaller ``root``.

    Alternates large-star and small-star steps (Kiveris et al., 2014). The number of iterations is
    roughly logarithmic in the longest path, and no component is ever collected in one place.
    """
    edges = store(edges.filter("node != root").distinct())
    while not _is_star_forest(edges):
        min_roots = edges.groupBy("node").agg(F.min("root").alias("least"))
        joined = salted_left_join(
            edges, min_roots.withColumnRenamed("node", "root"), "root", "node"
        )
        edges = store(
            joined.select("node", coalesce("least", "root").alias("root")).distinct()
        )
        if _is_star_forest(edges):
            break
        min_roots = edges.groupBy("node").agg(F.min("root").alias("least"))
        other_roots = salted_left_join(edges, min_roots, "node", "root").filter(
            "root != least"
        )
        edges = store(
            min_roots.union(other_roots.select("root", "least"))
            .toDF("node", "root")
            .distinct()
        )
    return edges


def assign_components(
    rows: DataFrame, classes: DataFrame, link_summaries: DataFrame, store: Store
) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to the materialized source rows of ``classes``."""
    link_summaries = store(link_summaries)
    edges = link_summaries.select(col("first_id").alias("node"), "root")
    components = connected_components(edges, store).withColumnRenamed(
        "node", "first_id"
    )
    degrees = link_summaries.groupBy("class_no").agg(F.sum("links").alias("links"))
    labels = (
        classes.join(degrees, "class_no", "left")
        .join(components, "first_id", "left")
        .select(
            "content",
            (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
            coalesce("root", "first_id").alias("component_id"),
        )
    )
    return salted_left_join(rows, labels, "content", "id").withColumns(
        {
            "n_links": coalesce("n_links", lit(0)),
            "component_id": coalesce("component_id", "id"),
        }
    )
