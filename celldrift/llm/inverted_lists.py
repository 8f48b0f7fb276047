"""Sharded inverted index with bounded shard sizes and BM25 impact scores.

Each task indexes its own partition, so there is no shuffle, and even the most frequent term's
posting list is just one short row per shard. In each row, ``docs`` holds 16-bit shard-local document
numbers and ``counts`` holds 32-bit term frequencies; ``df`` and ``total`` are their count and sum.
The row for the empty term, ``DOC_TABLE_TERM``, is the shard's document table: it holds the 64-bit
document ids and the document lengths instead.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    floor,
    isnotnull,
    lit,
    ln,
    regexp_extract_all,
    translate,
)

from celldrift.llm.max_score import PostingList
from celldrift.llm.texts import limit_arrow_batch_size, sanitized_text

DOC_TABLE_TERM = ""
POSTING_LIST_SCHEMA = (
    "shard long, term string, df long, total long, docs binary, counts binary"
)
SHARD_BYTES = 16 * 2**20
SHARD_DOCS = 2**16

# A term is a run of ASCII letters, ASCII digits and non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_NORMALIZATION_TABLE = bytes(
    b if re.match(TERM_PATTERN, chr(b)) else ord(" ") for b in range(256)
).lower()


@dataclass(frozen=True)
class Bm25Params:
    """BM25 ``k1`` in tenths and ``b`` in percent. Scores are integers, so ties are exact."""

    k1_tenths: int = 8
    b_percent: int = 90


@dataclass(frozen=True)
class Bm25Scorer(Bm25Params):
    """BM25 scorer for a corpus of ``n_docs`` documents with terms and ``n_terms`` total tokens."""

    n_docs: int = 0
    n_terms: int = 0

    def weight(self, doc_freq: Column) -> Column:
        """Return the IDF weight, in thousandths, for the given document frequency."""
        return floor(1000 * ln(lit(2.0 * self.n_docs + 2) / (2 * doc_freq + 1)))

    def dampings(self, doc_lengths: np.ndarray) -> np.ndarray:
        """Return each document's length norm: its half-saturation term frequency, in thousandths."""
        # Use Python integers because this product overflows int64 on a large corpus.
        relative_lengths = (
            doc_lengths.astype(object) * (self.b_percent * self.n_docs) // self.n_terms
        )
        return self.k1_tenths * (
            100 - self.b_percent + relative_lengths.astype(np.int64)
        )


def distinct_terms() -> Column:
    """Return the distinct terms of the ``text`` column, lowercasing ASCII letters only."""
    lowercased = translate(
        sanitized_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    return array_distinct(regexp_extract_all(lowercased, lit(TERM_PATTERN), 0))


def _iter_shards(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[tuple[list, list]]:
    """Yield the ids and normalized texts of each shard, skipping documents with no terms."""
    doc_ids, texts, n_bytes = [], [], 0
    for batch in batches:
        for doc_id, text in zip(
            batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary())
        ):
            if normalized := text.as_py().translate(_NORMALIZATION_TABLE).strip():
                doc_ids.append(doc_id)
                texts.append(normalized)
                n_bytes += len(normalized)
            if n_bytes >= max_bytes or len(doc_ids) == SHARD_DOCS:
                yield doc_ids, texts
                doc_ids, texts, n_bytes = [], [], 0
    if doc_ids:
        yield doc_ids, texts


def _pack_postings(
    values: np.ndarray, bounds: np.ndarray, doc_table: np.ndarray
) -> pa.Array:
    """Build a binary array of ``doc_table``, then each slice of ``values`` between two bounds."""
    offsets = np.append(0, doc_table.nbytes + bounds * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(doc_table.tobytes() + values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(bounds), buffers)


def _invert_shard(
    shard_id: int, doc_ids: list[int], texts: list[bytes]
) -> pa.RecordBatch:
    tokens = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
    encoded = tokens.flatten().dictionary_encode()
    doc_lengths = tokens.value_lengths().to_numpy()
    keys = encoded.indices.to_numpy().astype(np.int64) * SHARD_DOCS
    keys, term_freqs = np.unique(
        keys + np.repeat(np.arange(len(doc_ids)), doc_lengths), return_counts=True
    )
    bounds = keys.searchsorted(np.arange(len(encoded.dictionary) + 1) * SHARD_DOCS)
    return pa.record_batch(
        {
            "shard": np.full(len(bounds), shard_id),
            "term": pa.concat_arrays([pa.array([DOC_TABLE_TERM]), encoded.dictionary]),
            "df": np.append(len(doc_ids), np.diff(bounds)),
            "total": np.append(
                doc_lengths.sum(), np.add.reduceat(term_freqs, bounds[:-1])
            ),
            "docs": _pack_postings(
                (keys % SHARD_DOCS).astype("<u2"), bounds, np.array(doc_ids, "<i8")
            ),
            "counts": _pack_postings(
                term_freqs.astype("<u4"), bounds, doc_lengths.astype("<u4")
            ),
        }
    )


def build_inverted_index(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Index all documents with an id as ``POSTING_LIST_SCHEMA`` rows, which must be materialized."""

    def index_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_shard_id = TaskContext.get().partitionId() << 32
        for shard_id, (doc_ids, texts) in enumerate(
            _iter_shards(batches, shard_bytes), first_shard_id
        ):
            yield _invert_shard(shard_id, doc_ids, texts)

    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("long"), sanitized_text().alias("text"))
    return texts.filter(isnotnull("doc_id")).mapInArrow(
        index_partition, POSTING_LIST_SCHEMA
    )


def decode_shard(
    rows: list[dict], scorer: Bm25Scorer
) -> tuple[np.ndarray, dict[str, PostingList]]:
    """Decode a shard's ids and posting lists from its document table and rows with a ``weight``."""
    doc_table = next(row for row in rows if row["term"] == DOC_TABLE_TERM)
    length_norms = scorer.dampings(np.frombuffer(doc_table["counts"], "<u4"))
    postings = {}
    for row in filter(lambda row: row["weight"], rows):
        local_ids = np.frombuffer(row["docs"], "<u2").astype(np.intp)
        term_freqs = np.frombuffer(row["counts"], "<u4").astype(np.int64)
        impacts = row["weight"] * (
            10**9 * term_freqs // (1000 * term_freqs + length_norms[local_ids])
        )
        postings[row["term"]] = PostingList(local_ids, impacts, int(impacts.max()))
    return np.frombuffer(doc_table["docs"], "<i8"), postings
