"""Exact Jaccard self-join on word shingles, using the size-aware method (Deng, Tao and Li, 2018).

Two sets are *linked* if they meet the similarity threshold. With shingles sorted by ascending
frequency, linked sets share at least one shingle in their *prefixes*, and two if the prefixes are
extended by one. Small sets therefore enumerate the shingle pairs of their extended prefix, which
are selective even when single shingles are frequent. Large sets would generate too many pairs, so
they scan single-shingle posting lists instead. The size boundary is chosen by a cost model.

Candidate pairs are never materialized. Each set belongs to one bounded-size *block* and is
replicated to the blocks it shares a posting list with. Exact intersection sizes are then computed
per *tile* (pair of blocks).
"""

from __future__ import annotations

import logging

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_min,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    element_at,
    explode,
    expr,
    flatten,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    pmod,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from celldrift.functions.arrays import evaluate_once
from celldrift.llm import links, shingle_sets
from celldrift.llm.shingle_sets import Similarity
from celldrift.llm.staging import Store, stored, working_tables
from celldrift.operators.dedup import keep_first_per_key
from celldrift.operators.joins import lookup_join

BLOCK_SETS = 256
BLOCK_SHINGLES = 2**19
PAIRS_PER_SHINGLE = 1
_LIST_BATCH_SIZE = 4096

logger = logging.getLogger(__name__)


def _prefix_length(similarity: Similarity) -> Column:
    """Count the ``shared`` shingles in the prefix. Unique shingles are rarer and precede them."""
    return (F.size("shared") - similarity.least_overlap() + 1).cast("int")


def _sum_frequencies(frequencies: Column) -> Column:
    return aggregate(frequencies, lit(0.0), lambda acc, x: acc + x)


def _posting_group_key() -> Column:
    """Return the grouping key for postings: the set's clique, or its block if it has no clique."""
    return struct("clique", when(isnull("clique"), col("block")).alias("block"))


def choose_size_boundary(sets: DataFrame, similarity: Similarity) -> int:
    """Return the size cutoff that maximizes the savings of pair enumeration over posting scans.

    Scan cost is the number of entries actually read, regardless of how many sets each represents.
    Only sizes whose pair count stays within ``PAIRS_PER_SHINGLE`` are considered, so the number of
    signatures is linear in corpus size and never quadratic in text length.
    """

    def count_pairs(length: Column) -> Column:
        return length.cast("double") * (length + 1) / 2

    prefix_len = _prefix_length(similarity)
    size = col("n_shingles")
    can_enumerate = (
        count_pairs(size - similarity.least_overlap() + 1) <= PAIRS_PER_SHINGLE * size
    )
    postings = sets.select(
        when(can_enumerate, size).alias("size"),
        (count_pairs(prefix_len) / prefix_len).alias("pairs"),
        _posting_group_key().alias("party"),
        explode(F.slice("shared", 1, prefix_len)).alias("signature"),
    )
    entry_counts = postings.groupBy("signature").agg(
        count_distinct("party").alias("entries")
    )
    scans = postings.dropna(subset=["size"]).groupBy("signature", "size")
    scans = scans.agg(count("*").alias("scans"), F.sum("pairs").alias("pairs"))
    by_size = scans.join(entry_counts, "signature").groupBy("size")
    savings = sorted(by_size.agg(expr("sum(scans * entries - pairs)")).collect())
    sizes = [0, *(size for size, _ in savings)]
    return sizes[np.cumsum([0, *(saving for _, saving in savings)]).argmax()]


def _signatures(similarity: Similarity, boundary: int) -> Column:
    """Return a set's signatures (posting list keys). Linked sets share at least one."""
    prefix_len = _prefix_length(similarity)
    size = col("n_shingles")

    def hash_pairs_ending_at(shingle: Column, index: Column) -> Column:
        return transform(
            F.slice("shared", 1, index), lambda preceding: xxhash64(preceding, shingle)
        )

    pair_hashes = flatten(
        transform(F.slice("shared", 1, prefix_len + 1), hash_pairs_ending_at)
    )
    # Small sets also emit single shingles if they could link to a large set or on just one shingle.
    is_small = size <= boundary
    can_link_large = similarity.links(F.size("shared").cast("long"), size, boundary + 1)
    needs_single_shingles = (
        ~is_small | can_link_large | (similarity.least_overlap() < 2)
    )
    return concat(
        when(is_small, pair_hashes).otherwise(array()),
        when(needs_single_shingles, F.slice("shared", 1, prefix_len)).otherwise(
            array()
        ),
    )


def _locality_key(similarity: Similarity) -> Column:
    """Return a MinHash of the shingles about as frequent as the set's most frequent prefix shingle.

    Rarer edits and more frequent boilerplate are ignored, so the sets in a posting list fall into
    few ``home`` buckets.
    """

    def min_hash_near_frequency(target_freq: Column) -> Column:
        def keep_if_in_range(shingle: Column, freq: Column) -> Column:
            return when(freq.between(target_freq / 2, target_freq * 2), shingle)

        return array_min(zip_with("shared", "uses", keep_if_in_range))

    return evaluate_once(
        element_at("uses", _prefix_length(similarity)), min_hash_near_frequency
    )


def _required_block_count(block_sets: int) -> Column:
    return ceil(
        F.sum(greatest(lit(1 / block_sets), col("n_shingles") / BLOCK_SHINGLES))
    )


def _with_cliques(
    sets: DataFrame,
    similarity: Similarity,
    count_links: bool,
    block_sets: int,
    store: Store,
) -> DataFrame:
    """Add a nullable ``clique`` column. Sets in the same clique need no pairwise comparison.

    In each oversized ``home`` bucket, the set with the highest mean shingle frequency is the pivot.
    Sets form a clique if they overlap a pivot enough that any two of them must link. Without
    ``count_links``, linking to the pivot is sufficient.
    """
    mean_freq = _sum_frequencies(col("uses")) / col("n_shingles")
    pivot = struct(
        col("class_no").alias("no"), col("n_shingles").alias("size"), "shared"
    )
    buckets = sets.groupBy("home").agg(
        _required_block_count(block_sets).alias("blocks"),
        max_by(pivot, mean_freq).alias("pivot"),
    )
    pivots = store(buckets.filter("blocks > 1"))
    if pivots.isEmpty():
        return sets.withColumn("clique", lit(None).cast("long"))
    # A near-duplicate missing its group's ``home`` shingle is bucketed under another pivot shingle.
    clique_lookup = pivots.select(
        explode("pivot.shared").alias("home"), "blocks", "pivot.no"
    )
    clique_lookup = clique_lookup.groupBy("home").agg(
        F.max(struct("blocks", "no"))["no"].alias("clique")
    )
    assigned = lookup_join(sets, clique_lookup, "home", "left", spread_by="class_no")
    pivot_lookup = pivots.select(col("pivot.no").alias("clique"), "pivot")
    with_pivot = lookup_join(
        assigned, pivot_lookup, "clique", "left", spread_by="class_no"
    )
    overlap = F.size(array_intersect("shared", "pivot.shared")).cast("long")
    size = col("n_shingles")
    if count_links:
        is_member = similarity.links(2 * overlap - F.size("pivot.shared"), size, size)
    else:
        is_member = similarity.links(overlap, size, col("pivot.size"))
        is_member |= col("class_no") == col("clique")
    return store(
        with_pivot.withColumn("clique", when(is_member, col("clique"))).drop("pivot")
    )


def _with_blocks(sets: DataFrame, block_sets: int, store: Store) -> DataFrame:
    """Add a ``block`` id from the set's clique, or else its ``home``, salting oversized groups."""
    grouped = sets.withColumn("group", coalesce("clique", "home"))
    block_counts = grouped.groupBy("group").agg(
        _required_block_count(block_sets).alias("blocks")
    )
    joined = lookup_join(
        grouped,
        store(block_counts.filter("blocks > 1")),
        "group",
        "left",
        spread_by="class_no",
    )
    salt = pmod(xxhash64("first_id"), coalesce("blocks", lit(1)))
    return joined.withColumn("block", xxhash64("group", salt))


def _visits(
    sets: DataFrame, similarity: Similarity, boundary: int, store: Store
) -> DataFrame:
    """Pair each set with every ``other`` block that has a candidate in one of its posting lists.

    Sets are joined to posting groups (``party``) before those are expanded to blocks, so a set
    skips its own clique in one step, however many blocks that clique spans.
    """
    postings = store(
        sets.select(
            "class_no",
            "block",
            _posting_group_key().alias("party"),
            "n_shingles",
            F.size("shared").cast("long").alias("n_shared"),
            explode(_signatures(similarity, boundary)).alias("signature"),
        )
    )
    block_stats = store(
        postings.groupBy(
            "signature", col("party").alias("other_party"), col("block").alias("other")
        ).agg(
            count("*").alias("members"),
            F.min("n_shingles").alias("least_size"),
            F.max("n_shared").alias("most_shared"),
        )
    )
    join_keys = ["signature", "other_party"]
    is_same_clique = coalesce(
        col("party.clique") == col("other_party.clique"), lit(False)
    )
    has_other_sets = (col("other") != col("block")) | (col("members") > 1)
    max_overlap = least("n_shared", "most_shared")
    can_link = similarity.links(max_overlap, col("n_shingles"), col("least_size"))
    candidate_groups = postings.join(
        block_stats.select(join_keys).distinct(), "signature"
    ).filter(~is_same_clique)
    candidate_blocks = candidate_groups.join(block_stats, join_keys).filter(
        has_other_sets & can_link
    )
    return candidate_blocks.select("class_no", "block", "other").distinct()


def _intersection_sizes(sets: pa.ListArray) -> np.ndarray:
    """Compute a tile's pairwise intersection sizes by multiplying set-shingle incidence matrices."""
    _, shingle_ids = np.unique(sets.flatten().to_numpy(), return_inverse=True)
    order = np.argsort(shingle_ids)
    shingle_ids = shingle_ids[order]
    set_ids = pc.list_parent_indices(sets).to_numpy()[order]
    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, shingle_ids[-1] + 1, _LIST_BATCH_SIZE):
        batch = slice(*np.searchsorted(shingle_ids, [start, start + _LIST_BATCH_SIZE]))
        incidence = np.zeros(
            (len(sets), shingle_ids[batch][-1] - start + 1), np.float32
        )
        incidence[set_ids[batch], shingle_ids[batch] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps


def _verified(sets: DataFrame, visits: DataFrame, similarity: Similarity) -> DataFrame:
    """Verify candidates per tile. Each pair occurs in only one tile, so no link is counted twice."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        size, block, other_block = (
            tile[name].to_numpy() for name in ("n_shingles", "block", "other")
        )
        is_linked = similarity.links(
            _intersection_sizes(tile["shared"].combine_chunks()), size[:, None], size
        )
        np.fill_diagonal(is_linked, False)
        return links.summarize_tile_links(
            tile, *np.nonzero(is_linked & (other_block[:, None] == block))
        )

    tile_rows = visits.join(
        sets.select(*links.CLASS_COLUMNS, "n_shingles", "shared"), "class_no"
    )
    tiles = tile_rows.withColumn("tile", sort_array(array("block", "other"))).groupBy(
        "tile"
    )
    return tiles.applyInArrow(verify_tile, links.LINK_RESULT_SCHEMA)


def link_documents(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    count_links: bool = True,
    boundary: int | None = None,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and, optionally, ``n_links``.

    Texts are tokenized on ASCII whitespace, with only ASCII letters lowercased. ``component_id`` is
    the smallest id in the connected component. ``boundary`` and ``block_sets`` affect only
    performance.

    Exact duplicates and close near-duplicates take linear time at any group size. Less similar
    members of a large group are compared in tiles; without ``count_links``, only those that do not
    link to the group's pivot are.

    Null texts and texts with no words have no shingles and no links. Rows with a null id have no
    links and a null component. Very long texts are compared in full via the posting lists. Each
    input row yields one output row, and repeated rows link as exact duplicates. Other columns are
    ignored. Empty input returns no rows.
    """
    texts = docs.select(col("doc_id").cast("long").alias("id"), "text")
    with working_tables(docs.sparkSession) as store:
        sampled_sets = store(shingle_sets.sample_shingle_sets(texts, similarity))
        classes = store(
            links.build_equivalence_classes(sampled_sets, "n_shingles", "shingles")
        )
        candidates = store(shingle_sets.prefilter_classes(classes, similarity))
        sets = store(
            shingle_sets.build_full_shingle_sets(texts, candidates, similarity)
        )
        sets = shingle_sets.find_shared_shingles(sets, similarity, store)
        sets = store(sets.withColumn("home", _locality_key(similarity)))
        sets = _with_cliques(sets, similarity, count_links, block_sets, store)
        blocked_sets = _with_blocks(sets, block_sets, store)
        if boundary is None:
            boundary = choose_size_boundary(blocked_sets, similarity)
        logger.info("Sets of up to %d shingles enumerate pairs", boundary)
        visits = _visits(blocked_sets, similarity, boundary, store)
        link_results = _verified(sets, visits, similarity).union(
            links.summarize_clique_links(sets)
        )
        components = links.assign_components(
            sampled_sets.drop("shingles"), classes, link_results, store
        )
        output_cols = ["n_shingles", "component_id"] + ["n_links"] * count_links
        return stored(
            components.select(col("id").alias("doc_id"), *output_cols),
            "similar-documents",
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), block_sets: int = BLOCK_SETS
) -> DataFrame:
    """Keep the document with the smallest id in each connected component, with all its columns.

    Rows that share an id are treated as one document. It is dropped if any of its rows is a
    duplicate; otherwise the row whose text sorts first is kept. Rows with a null id and documents
    with no words are always kept.
    """
    unique_docs = keep_first_per_key(
        docs.filter(isnotnull("doc_id")), ["doc_id"], "text"
    )
    components = link_documents(
        docs, similarity, count_links=False, block_sets=block_sets
    )
    duplicate_ids = components.filter("doc_id != component_id").select("doc_id")
    deduplicated = unique_docs.join(duplicate_ids, "doc_id", "left_anti")
    return docs.filter(isnull("doc_id")).unionByName(deduplicated)
