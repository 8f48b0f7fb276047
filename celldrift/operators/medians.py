"""Exact daily medians per array position, in bounded memory regardless of the rows per day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode_outer, expr, when

from celldrift.functions.arrays import middle
from celldrift.operators.positions import collect_sorted_by_position, split_into_blocks
from celldrift.operators.slices import ROWS_THROUGH_CURRENT, VEHICLE_DAY_KEYS

_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def compute_medians_from_counts(
    counts: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute each group's ``median`` and count (``num``) from ``value`` frequencies (``times``).

    A value may appear in several rows, so counts can be merged by union. The median is selected by
    sorting, which can spill to disk.
    """
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY value"
    past_midpoint_sql = f"2 * sum(times) OVER ({window_spec} {ROWS_THROUGH_CURRENT}) - sum(times) OVER ({window_spec} {_UNBOUNDED_FRAME})"
    median_sql = (
        "(min(value) FILTER (WHERE past >= 0) + min(value) FILTER (WHERE past > 0)) / 2"
    )
    grouped = counts.selectExpr("*", f"{past_midpoint_sql} AS past").groupBy(*keys)
    return grouped.agg(
        expr(f"{median_sql} AS median"), expr("sum(times) AS num"), *extra_aggs
    )


def compute_position_medians(
    frames: DataFrame, array_col: str, **min_max_funcs: str
) -> DataFrame:
    """Compute the ``median`` and count (``num``) per vehicle-day and 0-based ``position``.

    ``frames`` must have ``slice`` and ``is_split``, which is true if the day has several slices.
    Only one slice's values are held in memory, one block of positions at a time. A slice that
    covers its whole day emits only its medians; the others emit a count per value.

    ``min_max_funcs`` maps additional columns to their aggregate function, ``min`` or ``max``.
    """
    extra_aggs = [
        expr(f"{func}({name}) AS {name}") for name, func in min_max_funcs.items()
    ]
    emitted_values = when(col("is_split"), col("ordered")).otherwise(
        array(middle("ordered"))
    )
    counts = (
        split_into_blocks(frames, array_col)
        .groupBy("slice", *VEHICLE_DAY_KEYS, "is_split", "offset")
        .agg(collect_sorted_by_position(array_col).alias("columns"), *extra_aggs)
        .selectExpr("*", "posexplode_outer(columns) AS (index, ordered)")
        .selectExpr(
            "*", "offset + index AS position", "if(is_split, 1, size(ordered)) AS times"
        )
        .withColumn("value", explode_outer(emitted_values))
        .filter("value IS NOT NULL")
        .groupBy("slice", *VEHICLE_DAY_KEYS, *min_max_funcs, "position", "value")
        .agg(expr("sum(times) AS times"))
    )
    return compute_medians_from_counts(
        counts, [*VEHICLE_DAY_KEYS, "position"], *extra_aggs
    )
