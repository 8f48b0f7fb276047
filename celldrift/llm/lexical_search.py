"""Exact top-k BM25 search for a query table (``item_id``, ``text``) of any size.

The index is sharded by document. It stores posting lists for all terms, plus intersection lists and
maximum joint scores for term pairs taken from a representative query workload. A search
hash-partitions the queries into bounded-size *blocks*, joins on term to gather each shard's posting
lists for a block, finds the shard's top documents with MaxScore, and merges results across shards.
"""

from __future__ import annotations

import dataclasses
import json
import math
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    desc,
    explode,
    isnotnull,
    lead,
    lit,
    pmod,
    row_number,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from celldrift.llm.inverted_lists import (
    POSTING_LIST_SCHEMA,
    DOC_TABLE_TERM,
    SHARD_BYTES,
    Bm25Params,
    Bm25Scorer,
    decode_shard,
    distinct_terms,
    build_inverted_index,
)
from celldrift.llm.max_score import (
    PairPostingList,
    top_k_documents,
    build_term_groups,
    intersect_postings,
)
from celldrift.llm.staging import Store, stored, working_tables
from celldrift.operators.joins import lookup_join
from celldrift.sources.storage import read_marker, write_note

# Approximate total number of query terms per block.
BLOCK_TERMS = 2**15

# A pair's ``term`` is its two terms joined by a space, so it cannot collide with a single term.
_PAIR_SCHEMA = "shard long, term string, docs binary, joint_peak long"
_HIT_SCHEMA = "item_id long, doc_id long, score long"


@dataclass(frozen=True)
class SearchIndex:
    """Persisted posting lists for single terms (``lists``) and term ``pairs``, with their scorer."""

    lists: DataFrame
    pairs: DataFrame
    scoring: Bm25Scorer

    @classmethod
    def open(cls, spark: SparkSession, index_dir: str) -> SearchIndex:
        """Load a complete index written by :func:`write_index`."""
        if not (scorer_json := read_marker(spark, f"{index_dir}/scoring.json")):
            raise FileNotFoundError(f"{index_dir} holds no complete search index.")
        return cls(
            spark.read.schema(POSTING_LIST_SCHEMA).parquet(f"{index_dir}/lists"),
            spark.read.schema(_PAIR_SCHEMA).parquet(f"{index_dir}/pairs"),
            Bm25Scorer(**json.loads(scorer_json)),
        )


def _weight_query_terms(
    queries: DataFrame, postings: DataFrame, scorer: Bm25Scorer, store: Store
) -> DataFrame:
    """Return each query's terms with a positive ``weight``, and the next rarer term as ``partner``.

    Terms of similar weight become non-essential in MaxScore at about the same time, so their joint
    upper bound prunes the most.
    """
    valid_queries = queries.where(isnotnull("item_id"))
    terms = valid_queries.select(
        col("item_id").cast("long"), explode(distinct_terms()).alias("term")
    )
    vocabulary = store(terms.select("term").distinct())
    by_term = lookup_join(
        postings, vocabulary, "term", "left_semi", spread_by="shard"
    ).groupBy("term")
    weights = store(
        by_term.agg(scorer.weight(F.sum("df")).alias("weight")).where("weight > 0")
    )
    weighted_terms = lookup_join(terms.distinct(), weights, "term", spread_by="item_id")
    weight_window = Window.partitionBy("item_id").orderBy("weight", "term")
    return store(weighted_terms.withColumn("partner", lead("term").over(weight_window)))


def _block_id(n_rows: int, block_terms: int, *keys: str) -> Column:
    return pmod(xxhash64(*keys), lit(max(math.ceil(n_rows / block_terms), 1))).alias(
        "block"
    )


def _group_by_shard_and_block(
    postings: DataFrame, required_terms: DataFrame, store: Store
) -> GroupedData:
    """Group the required posting lists by shard and block, adding the shard's document table."""
    doc_table_keys = required_terms.select(
        "block", lit(DOC_TABLE_TERM).alias("term")
    ).distinct()
    required_terms = store(
        required_terms.unionByName(doc_table_keys, allowMissingColumns=True)
    )
    return lookup_join(postings, required_terms, "term", spread_by="shard").groupBy(
        "shard", "block"
    )


def _build_pair_postings(
    postings: DataFrame,
    terms: DataFrame,
    scorer: Bm25Scorer,
    block_terms: int,
    store: Store,
) -> DataFrame:
    """Return one row per term pair and shard with both terms, even if the intersection is empty."""
    schema = to_arrow_schema(StructType.fromDDL(_PAIR_SCHEMA))

    def intersect_pairs(group: pa.Table) -> pa.Table:
        rows, results = group.to_pylist(), []
        _, shard_postings = decode_shard(rows, scorer)
        for row in rows:
            for partner in filter(shard_postings.__contains__, row["partners"] or ()):
                local_ids, max_score = intersect_postings(
                    shard_postings[row["term"]], shard_postings[partner]
                )
                pair_row = (
                    row["shard"],
                    f"{row['term']} {partner}",
                    local_ids.astype("<u2").tobytes(),
                    max_score,
                )
                results.append(dict(zip(schema.names, pair_row)))
        return pa.Table.from_pylist(results, schema)

    pairs = store(terms.select("term", "partner").dropna().distinct())
    pairs = pairs.select(
        _block_id(pairs.count(), block_terms, "term", "partner"), "term", "partner"
    )
    required_terms = (
        pairs.union(pairs.select("block", "partner", lit(None)))
        .groupBy("block", "term")
        .agg(collect_list("partner").alias("partners"))
        .join(terms.select("term", "weight").distinct(), "term")
    )
    return _group_by_shard_and_block(postings, required_terms, store).applyInArrow(
        intersect_pairs, _PAIR_SCHEMA
    )


def write_index(
    docs: DataFrame,
    workload: DataFrame,
    index_dir: str,
    bm25_params: Bm25Params = Bm25Params(),
    shard_bytes: int = SHARD_BYTES,
    block_terms: int = BLOCK_TERMS,
) -> SearchIndex:
    """Write an index of all document terms and of the term pairs in the ``workload`` queries.

    Results are exact for any query; queries similar to the workload benefit from more pruning.

    Texts are indexed in full. Rows with a null id, a null text or no terms are excluded from both
    search results and corpus statistics. Every other row counts as one document, including
    duplicate rows. Other columns are ignored. Empty input produces an index that returns no
    results.
    """
    spark = docs.sparkSession
    marker_path = f"{index_dir}/scoring.json"
    write_note(spark, marker_path, "")
    build_inverted_index(docs, shard_bytes).write.parquet(
        f"{index_dir}/lists", mode="overwrite"
    )
    postings = spark.read.schema(POSTING_LIST_SCHEMA).parquet(f"{index_dir}/lists")
    n_docs, n_terms = (
        postings.where(col("term") == DOC_TABLE_TERM)
        .agg(F.sum("df"), F.sum("total"))
        .first()
    )
    scorer = Bm25Scorer(
        bm25_params.k1_tenths, bm25_params.b_percent, n_docs or 0, n_terms or 0
    )
    with working_tables(spark) as store:
        terms = _weight_query_terms(workload, postings, scorer, store)
        pair_postings = _build_pair_postings(
            postings, terms, scorer, block_terms, store
        )
        pair_postings.write.parquet(f"{index_dir}/pairs", mode="overwrite")
    write_note(spark, marker_path, json.dumps(dataclasses.asdict(scorer)))
    return SearchIndex.open(spark, index_dir)


def _search_shard(group: pa.Table, scorer: Bm25Scorer, top_k: int) -> pa.Table:
    """Return one shard's ``top_k`` documents for each query in a block."""
    rows = group.to_pylist()
    doc_ids, shard_postings = decode_shard(rows, scorer)
    terms_by_query = defaultdict(dict)
    pairs_by_query = defaultdict(dict)
    for row in rows:
        if row["term"] in shard_postings:
            for item_id in row["items"]:
                terms_by_query[item_id][row["term"]] = shard_postings[row["term"]]
        elif row["term"] != DOC_TABLE_TERM:
            pair_postings = PairPostingList(
                np.frombuffer(row["docs"], "<u2").astype(np.intp), row["joint_peak"]
            )
            for item_id in row["items"]:
                pairs_by_query[item_id][tuple(row["term"].split(" "))] = pair_postings
    results = [np.empty((3, 0), np.int64)]
    for item_id in terms_by_query:
        hits = top_k_documents(
            build_term_groups(terms_by_query[item_id], pairs_by_query[item_id]),
            doc_ids,
            top_k,
        )
        results.append(
            np.stack([np.full(len(hits.scores), item_id), hits.doc_ids, hits.scores])
        )
    return pa.table(list(np.hstack(results)), names=["item_id", "doc_id", "score"])


def search(
    index: SearchIndex,
    queries: DataFrame,
    top_k: int = 10,
    block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """Return each query's ``top_k`` hits as ``item_id``, 1-based ``rank``, ``doc_id`` and ``score``.

    A score is the sum of BM25 impacts over the query's distinct terms; only positive scores are
    returned. Ties are broken by ascending ``doc_id``. ``block_terms`` affects only performance.

    Rows that share an ``item_id`` are merged into one query, with no limit on its number of terms.
    Queries with a null id or no indexed terms (including null or empty text) return no rows, as
    does empty input. Other columns are ignored.
    """
    if top_k < 1:
        raise ValueError("A search must ask for at least one document.")
    scorer = index.scoring
    with working_tables(queries.sparkSession) as store:
        terms = _weight_query_terms(queries, index.lists, scorer, store)
        terms = terms.select("*", _block_id(terms.count(), block_terms, "item_id"))
        pair_cols = {"term": concat_ws(" ", "term", "partner"), "weight": lit(None)}
        required_terms = terms.union(terms.dropna().withColumns(pair_cols)).groupBy(
            "block", "term", "weight"
        )
        groups = _group_by_shard_and_block(
            index.lists.drop("df", "total").unionByName(
                index.pairs, allowMissingColumns=True
            ),
            required_terms.agg(collect_list("item_id").alias("items")),
            store,
        )
        hits = groups.applyInArrow(
            lambda group: _search_shard(group, scorer, top_k), _HIT_SCHEMA
        )
        # Spark also applies the limit before the shuffle, so a task sends only ``top_k`` rows per query.
        rank = row_number().over(
            Window.partitionBy("item_id").orderBy(desc("score"), "doc_id")
        )
        ranked = hits.select("item_id", rank.alias("rank"), "doc_id", "score")
        return stored(ranked.where(col("rank") <= top_k), "search-results")
