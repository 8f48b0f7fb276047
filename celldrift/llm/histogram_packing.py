"""Corpus-wide best-fit sequence packing, planned from a histogram of piece lengths.

Pieces of equal length are interchangeable, so best-fit-decreasing needs only their counts. The
plan's size depends on the capacity rather than the corpus size, yet it uses exactly as many
sequences as packing each piece individually would.
"""

from __future__ import annotations

import bisect
import math
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from celldrift.llm.staging import stored


class SlotRange(NamedTuple):
    """Slots for pieces of one length, ``per_sequence`` in each of a run of consecutive sequences."""

    length: int
    first_rank: int
    first_sequence: int
    sequences: int
    per_sequence: int
    first_offset: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Run best-fit-decreasing on a length histogram, filling one range of sequences at a time."""
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every piece must have a length from 1 to {capacity}.")
    plan: list[SlotRange] = []
    # Ranges of equally full sequences as (free, first, count), sorted by ascending free space.
    ranges = [(capacity, 0, sum(histogram.values()))]
    for length, piece_count in sorted(histogram.items(), reverse=True):
        rank = 0
        while remaining := piece_count - rank:
            free, first, count = ranges.pop(bisect.bisect_left(ranges, (length,)))
            per_sequence = min(free // length, remaining)
            used = min(count, remaining // per_sequence)
            plan.append(
                SlotRange(length, rank, first, used, per_sequence, capacity - free)
            )
            bisect.insort(ranges, (free - per_sequence * length, first, used))
            if used < count:
                bisect.insort(ranges, (free, first + used, count - used))
            rank += per_sequence * used
    return plan


def _with_rank_by_length(pieces: DataFrame, num_buckets: int) -> DataFrame:
    """Add a 0-based ``rank`` within each length, without shuffling a whole length to one task.

    Each length is salted into buckets, which are ranked separately and offset by the cumulative
    size of the preceding buckets.
    """
    salted = pieces.withColumn("stripe", pmod("draw", lit(num_buckets)))
    bucket_sizes = salted.groupBy("length", "stripe").count()
    cumsum = F.sum("count").over(Window.partitionBy("length").orderBy("stripe"))
    offsets = bucket_sizes.select(
        "length", "stripe", (cumsum - col("count")).alias("before")
    )
    row_num = row_number().over(
        Window.partitionBy("length", "stripe").orderBy("draw", "row")
    )
    return salted.join(offsets, ["length", "stripe"]).withColumn(
        "rank", col("before") + row_num - 1
    )


def assign_slots(pieces: DataFrame, capacity: int) -> DataFrame:
    """Pack rows by ``length``, adding the ``sequence_id`` and ``offset`` assigned to each.

    Sequences are numbered from 0 and filled without gaps. Rows of equal length are assigned in hash
    order, so the result is deterministic on any cluster. Duplicate rows get separate slots.
    Existing ``sequence_id`` and ``offset`` columns are replaced and all others are preserved.
    Empty input returns no rows. A length that is null or outside [1, capacity] raises
    ``ValueError``; :func:`~.pieces.tokenize_and_split` never produces one.
    """
    pieces = pieces.drop("sequence_id", "offset")
    rows = pieces.select(
        "length", xxhash64("*").alias("draw"), struct("*").alias("row")
    )
    rows = stored(rows, "pieces")
    histogram = dict(rows.groupBy("length").count().take(capacity + 1))
    plan = pa.Table.from_pylist(
        [slot_range._asdict() for slot_range in plan_slots(histogram, capacity)],
        pa.schema(dict.fromkeys(SlotRange._fields, pa.int64())),
    )
    # The square root bounds both the expected rows per bucket and the buckets per length.
    num_buckets = math.isqrt(max(histogram.values(), default=1))
    slot_index = col("rank") - col("first_rank")
    return (
        _with_rank_by_length(rows, num_buckets)
        .join(broadcast(rows.sparkSession.createDataFrame(plan)), "length")
        .filter(
            (slot_index >= 0) & (slot_index < col("sequences") * col("per_sequence"))
        )
        .select(
            "row.*",
            expr("first_sequence + (rank - first_rank) DIV per_sequence").alias(
                "sequence_id"
            ),
            expr("first_offset + (rank - first_rank) % per_sequence * length").alias(
                "offset"
            ),
        )
    )
