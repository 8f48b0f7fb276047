"""Word shingle sets for documents, with lossless pruning of sets that cannot have a match.

A singleton shingle occurs in only one set, so it is never part of an intersection. A set with too
many singletons cannot reach the similarity threshold, and the remaining sets only need their shared
shingles. Shingles are compared by 64-bit hashes and whole sets by 128-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)

from celldrift.llm.links import CLASS_COLUMNS
from celldrift.llm.staging import Store
from celldrift.llm.texts import with_text_fields
from celldrift.operators.dedup import keep_first_per_key

# The prefilter samples this multiple of the maximum singleton fraction a matching set can have.
_SCREEN_MARGIN = 1.6


@dataclass(frozen=True)
class Similarity:
    """Two texts match if the Jaccard similarity of their shingles is at least ``percent``."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the percentage must be from 1 to 100."
            )

    def links(self, overlap, size, other_size):
        """Return whether the overlap and set sizes meet the threshold; takes columns or arrays."""
        return (100 + self.percent) * overlap >= self.percent * (size + other_size)

    def least_overlap(self) -> Column:
        """Return the minimum overlap a set of size ``n_shingles`` needs to match another set."""
        return expr(f"({self.percent} * n_shingles + 99) DIV 100")


def shingle_hashes(text: str, shingle_words: int) -> np.ndarray:
    """Return sorted, distinct shingle hashes. A text under ``shingle_words`` is one shingle."""
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.encode().lower().split()), np.uint64
    )
    n_shingles = max(len(word_hashes) - shingle_words + 1, 1)
    hashes = word_hashes[:n_shingles]
    for offset in range(1, min(shingle_words, len(word_hashes))):
        mixed = (hashes ^ (hashes >> 29)) * 0x9E3779B97F4A7C15
        hashes = mixed + word_hashes[offset : offset + n_shingles]
    hashes = np.sort(hashes.view(np.int64))
    return np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])


def _with_shingles(
    texts: DataFrame, similarity: Similarity, fraction: float = 1.0
) -> DataFrame:
    """Add each set's digest, size and ``shingles`` in the lowest ``fraction`` of the hash range."""
    max_hash = int(min(fraction, 1.0) * 2**64) - 2**63 - 1

    def shingle_text(text: str) -> tuple:
        hashes = shingle_hashes(text, similarity.shingle_words)
        digest = xxhash.xxh3_128_digest(hashes) if len(hashes) else None
        return digest, len(hashes), hashes[hashes <= max_hash]

    return with_text_fields(
        texts, "content binary, n_shingles long, shingles array<long>", shingle_text
    )


def sample_shingle_sets(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the ``content`` digest, set size and prefilter shingle sample for each ``id``."""
    fraction = _SCREEN_MARGIN * max(100 - similarity.percent, 1) / 100
    sets = _with_shingles(texts, similarity, fraction).drop("text")
    return sets.withColumn("content", when(isnotnull("id"), col("content")))


def _postings(sets: DataFrame) -> DataFrame:
    return sets.select("class_no", explode("shingles").alias("shingle"))


def prefilter_classes(classes: DataFrame, similarity: Similarity) -> DataFrame:
    """Drop classes whose sampled shingles include too many singletons to allow a match.

    All sets sample the same hash range, so a singleton in the sample is also a singleton in the
    corpus. This eliminates most unique documents at a fraction of the cost of counting every
    shingle.
    """
    counts = _postings(classes).groupBy("shingle")
    counts = counts.agg(count("*").alias("uses"), F.min("class_no").alias("class_no"))
    singleton_counts = (
        counts.filter("uses = 1").groupBy("class_no").agg(count("*").alias("lone"))
    )
    max_overlap = col("n_shingles") - coalesce("lone", lit(0))
    joined = classes.drop("shingles").join(singleton_counts, "class_no", "left")
    return joined.filter(max_overlap >= similarity.least_overlap()).select(
        *CLASS_COLUMNS, "content"
    )


def build_full_shingle_sets(
    texts: DataFrame, classes: DataFrame, similarity: Similarity
) -> DataFrame:
    """Compute all ``shingles`` of each class from the text of its first document."""
    candidates = classes.withColumnRenamed("content", "wanted").hint("shuffle_hash")
    sets = _with_shingles(
        texts.join(candidates, col("id") == col("first_id")), similarity
    )
    matched = sets.filter("content = wanted").select(
        *CLASS_COLUMNS, "n_shingles", "shingles"
    )
    return keep_first_per_key(matched, ["class_no"], "class_no")


def find_shared_shingles(
    sets: DataFrame, similarity: Similarity, store: Store
) -> DataFrame:
    """Return sets with enough ``shared`` shingles, listed rarest first with their ``uses``."""
    counts = (
        _postings(sets)
        .groupBy("shingle")
        .agg(count("*").alias("uses"))
        .filter("uses > 1")
    )
    # Materialize the counts so Spark can split skewed partitions of hot shingles in the join.
    by_set = _postings(sets).join(store(counts), "shingle").groupBy("class_no")
    entries = by_set.agg(
        sort_array(collect_list(struct("uses", "shingle"))).alias("entries")
    )
    return (
        sets.join(entries, "class_no")
        .filter(F.size("entries") >= similarity.least_overlap())
        .select(
            *CLASS_COLUMNS,
            "n_shingles",
            col("entries.shingle").alias("shared"),
            "entries.uses",
        )
    )
