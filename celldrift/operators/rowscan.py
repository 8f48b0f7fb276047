"""Row-key range scans of the row store, implemented as filters and joins.

Records are not shuffled unless the requests are too large to broadcast, and even then only the
records of requested vehicles are shuffled.
"""

from __future__ import annotations

import itertools
import operator
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    array_union,
    coalesce,
    collect_set,
    conv,
    explode,
    expr,
    isnull,
    least,
    left,
    lit,
    rpad,
    sequence,
    struct,
    substr,
    substring,
    when,
)

from celldrift.functions.arrays import with_optimizer_barrier
from celldrift.functions.rowkeys import TIME_DIGITS, VIN_LENGTH, rowkey, time_suffix
from celldrift.functions.times import to_time_string, epoch_seconds
from celldrift.operators import joins
from celldrift.sources.metastore import quoted_text
from celldrift.sources.storage import checkpoint

# The first three time digits of a key identify a 13-hour time slot.
_SLOT_DIGITS = 3
_IRREGULAR_SLOT = -1
# Maximum slots enumerated per request. Longer requests look up which slots contain records.
_MAX_ENUMERATED_SLOTS = 256

# Maximum key ranges in the pushdown filter, which lets Parquet skip row groups.
_MAX_PUSHDOWN_RANGES = 64


def coalesce_ranges(
    ranges: Iterable[tuple[str, str]], max_ranges: int
) -> list[tuple[str, str]]:
    """Merge key ranges into at most ``max_ranges`` covering ranges, split at the widest gaps."""
    if not (ranges := sorted(ranges)):
        return []
    starts = [start for start, _ in ranges]
    stops = list(itertools.accumulate((stop for _, stop in ranges), max))

    def key_to_int(key: str) -> int:
        return int.from_bytes(key.encode().ljust(32, b"\0")[:32])

    gaps = {
        i: key_to_int(starts[i]) - key_to_int(stops[i - 1])
        for i in range(1, len(ranges))
    }
    widest_gap_indices = sorted(gaps, key=gaps.get, reverse=True)[: max_ranges - 1]
    split_indices = [
        0,
        *sorted(i for i in widest_gap_indices if gaps[i] > 0),
        len(ranges),
    ]
    return [
        (starts[first], stops[end - 1])
        for first, end in itertools.pairwise(split_indices)
    ]


def _prefilter_by_ranges(
    records: DataFrame, ranges: Iterable[tuple[str, str]]
) -> DataFrame:
    """Filter records to the coalesced ranges, which may include keys between the given ranges."""
    predicates = (
        f"rowkey >= {quoted_text(start)} AND rowkey < {quoted_text(stop)}"
        for start, stop in coalesce_ranges(ranges, _MAX_PUSHDOWN_RANGES)
    )
    return records.filter(" OR ".join(predicates) or "false")


def _key_prefix(key: str) -> Column:
    return substring(key, 1, VIN_LENGTH).alias("head")


def _key_slot(key: str) -> Column:
    """Parse the base-36 digits after the key prefix into a slot number that preserves key order."""
    digits = substring(key, VIN_LENGTH + 1, _SLOT_DIGITS)
    slot = conv(rpad(digits, _SLOT_DIGITS, "0"), 36, 10).cast("int")
    return when(digits.rlike(r"^[0-9A-Z]*\z"), slot).otherwise(_IRREGULAR_SLOT)


def with_key_ranges(requests: DataFrame) -> DataFrame:
    """Add key bounds and, where enumerable, ``slots``. Drop requests with an empty range."""
    start_s = epoch_seconds("start_time")
    stop_s = epoch_seconds("stop_time")
    bounds = struct(
        rowkey("vin", start_s).alias("start_key"),
        rowkey("vin", stop_s).alias("stop_key"),
        (start_s < stop_s).alias("forwards"),
    )
    ranges = requests.select("*", with_optimizer_barrier(bounds)).filter(
        "forwards AND start_key < stop_key"
    )
    first_slot = _key_slot("start_key")
    last_slot = _key_slot("stop_key")
    is_enumerable = (F.length("vin") >= VIN_LENGTH) & (
        F.abs(last_slot - first_slot) < _MAX_ENUMERATED_SLOTS
    )
    slots = array_union(sequence(first_slot, last_slot), lit([_IRREGULAR_SLOT]))
    return ranges.withColumn("slots", when(is_enumerable, slots))


def _join_overlapping_ranges(
    spans: DataFrame, ranges: DataFrame, vin_lengths: set[int], how: str
) -> DataFrame:
    """Join key spans to the ranges that overlap them. All keys in a span must share a prefix."""
    prefixes = array_distinct(
        array(*(substring("first_key", 1, n) for n in vin_lengths))
    )
    prefixed_spans = spans.withColumn(
        "span_start", explode(prefixes.cast("array<string>"))
    )
    ranges = ranges.withColumn(
        "range_start", left(_key_prefix("start_key"), F.length("vin"))
    )
    overlap_condition = (
        "span_start = range_start AND start_key <= last_key AND first_key < stop_key"
    )
    return prefixed_spans.join(ranges, expr(overlap_condition), how)


def filter_spans_by_ranges(spans: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return the spans, from ``first_key`` to ``last_key``, that overlap any VIN's key range.

    All keys in a span share their first ``VIN_LENGTH`` characters. The result may have duplicates.
    """
    lengths = (
        ranges.select(least(F.length("vin"), lit(VIN_LENGTH))).distinct().collect()
    )
    return _join_overlapping_ranges(
        spans, ranges, {n for (n,) in lengths}, "left_semi"
    ).select(spans.columns)


def _find_occupied_slots(
    ranges: DataFrame, keyed_records: DataFrame, vin_lengths: set[int]
) -> DataFrame:
    """Pair each range with every non-empty ``(head, slot)`` it overlaps. Only keys are read."""
    occupied_slots = keyed_records.groupBy("head", "slot").agg(
        F.min("rowkey").alias("first_key"), F.max("rowkey").alias("last_key")
    )
    return _join_overlapping_ranges(
        occupied_slots, ranges, vin_lengths, "inner"
    ).select(*ranges.columns, "head", "slot")


def scan_ranges(records: DataFrame, requests: DataFrame) -> DataFrame:
    """Join requests ``(vin, start_time, stop_time)`` to the records in their key range.

    The start is inclusive and the stop exclusive. The join key is vehicle and time slot, so a
    request is only compared with nearby records, and a high-volume vehicle spreads over many tasks.
    """
    ranges = with_key_ranges(requests)
    slot_count = coalesce(array_size("slots"), lit(0))
    vin_length = when(isnull("slots"), least(F.length("vin"), lit(VIN_LENGTH)))
    # Collect one row per three-character key prefix, regardless of the number of requests.
    prefix_stats = (
        ranges.groupBy(substring("start_key", 1, 3))
        .agg(
            struct(F.min("start_key"), F.max("stop_key")).alias("bounds"),
            F.sum(slot_count).alias("rows"),
            F.sum(slot_count * joins.estimate_row_bytes(ranges.drop("slots"))).alias(
                "bytes"
            ),
            collect_set(vin_length).alias("vin_lengths"),
        )
        .collect()
    )
    prefiltered = _prefilter_by_ranges(
        records, (tuple(stats.bounds) for stats in prefix_stats)
    )
    keyed_records = prefiltered.select(
        "*", _key_prefix("rowkey"), _key_slot("rowkey").alias("slot")
    )

    requested_slots = ranges.select(
        "*", _key_prefix("start_key"), explode("slots").alias("slot")
    ).drop("slots")
    can_broadcast = joins.is_within_broadcast_limit(
        sum(s.rows for s in prefix_stats), sum(s.bytes for s in prefix_stats)
    )
    if vin_lengths := {
        length for stats in prefix_stats for length in stats.vin_lengths
    }:
        unenumerated_ranges = ranges.filter(isnull("slots")).drop("slots")
        requested_slots = checkpoint(
            requested_slots.union(
                _find_occupied_slots(unenumerated_ranges, keyed_records, vin_lengths)
            )
        )
        can_broadcast = joins.is_broadcastable(requested_slots)
    if not can_broadcast:
        keyed_records = joins.lookup_join(
            keyed_records,
            requested_slots.select("head").distinct(),
            "head",
            "left_semi",
            "rowkey",
        )
    return (
        keyed_records.join(
            requested_slots.hint("broadcast" if can_broadcast else "merge"),
            ["head", "slot"],
        )
        .filter("start_key <= rowkey AND rowkey < stop_key")
        .select(*requests.columns, *records.columns)
    )


def select_records(
    records: DataFrame,
    vins: Sequence[str] | None = None,
    start_time: str | None = None,
    stop_time: str | None = None,
) -> DataFrame:
    """Return the records in ``[start_time, stop_time)`` for ``vins``, or for all vehicles if None.

    The filters only use row keys, so records outside the selection are never parsed.
    """
    key_length = F.length("rowkey")
    vin_length = when(key_length > VIN_LENGTH, VIN_LENGTH).otherwise(
        key_length - TIME_DIGITS
    )
    for time, compare in ((start_time, operator.ge), (stop_time, operator.lt)):
        if time is not None:
            bound = time_suffix(epoch_seconds(lit(to_time_string(time))))
            records = records.filter(compare(substr("rowkey", vin_length + 1), bound))
    if vins is None:
        return records
    prefixes = sorted({vin.upper()[::-1] for vin in vins})
    prefixes_df = records.sparkSession.createDataFrame(
        pa.table({"head": pa.array(prefixes, pa.string())})
    )
    prefiltered = _prefilter_by_ranges(
        records, ((prefix, f"{prefix}~") for prefix in prefixes)
    )
    keyed_records = prefiltered.withColumn("head", left("rowkey", vin_length))
    return joins.lookup_join(
        keyed_records, prefixes_df, "head", "left_semi", spread_by="rowkey"
    ).drop("head")
