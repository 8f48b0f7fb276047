"""Checks against a model's accepted ranges, given as arrays of ``(lo, hi, lo_incl, hi_incl)``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_min,
    array_remove,
    array_size,
    coalesce,
    exists,
    isnull,
    lit,
    when,
)


def _range_contains(bounds: Column, value: Column) -> Column:
    above_lo = when(bounds["lo_incl"], value >= bounds["lo"]).otherwise(
        value > bounds["lo"]
    )
    below_hi = when(bounds["hi_incl"], value <= bounds["hi"]).otherwise(
        value < bounds["hi"]
    )
    return below_hi & above_lo


def in_any_range(value: Column, ranges: Column | str) -> Column:
    """Return true if any range contains the value; false for a null value or no ranges."""
    return coalesce(
        exists(ranges, lambda bounds: _range_contains(bounds, value)), lit(False)
    )


def lowest_range_start(value: Column, ranges: Column | str) -> Column:
    """Return the minimum ``lo`` of the ranges containing the value, or null if there are none."""
    return array_min(
        F.filter(ranges, lambda bounds: _range_contains(bounds, value))["lo"]
    )


def count_out_of_range(values: Column | str, ranges: Column | str) -> Column:
    """Count the elements outside all ranges, including nulls. Return 0 if ``ranges`` is null."""
    # A pack has few distinct values, so deduplicate first and check each one once.
    in_range = F.filter(
        array_distinct(values), lambda value: in_any_range(value, ranges)
    )
    out_of_range = aggregate(
        in_range, values, lambda acc, value: array_remove(acc, value)
    )
    return when(isnull(ranges), 0).otherwise(array_size(out_of_range))
