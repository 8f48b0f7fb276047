"""Skew-resistant window operations over a vehicle-day, without sending the whole day to one task.

A frame's day comes from the vehicle's clock, and a stuck clock puts months of frames into one day.
Rowkeys keep advancing, so each day is split by key into *slices* and processed as a prefix scan:
window functions run within each slice, one summary row per slice goes through a window over the
day, and the resulting *boundary state* (adjacent rows and running totals) is joined back to the
slice's rows.

All keys that fall within the day itself form one slice. A day with a correct clock therefore has
no boundary state, and if every vehicle's clock is correct, the table that is joined back is empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from celldrift.functions.arrays import with_optimizer_barrier
from celldrift.functions.rowkeys import TIME_DIGITS, rowkey
from celldrift.functions.times import SECONDS_PER_DAY

VEHICLE_DAY_KEYS = ("vin", "stat_date")

# Columns that identify a frame and order it within its vehicle-day.
FRAME_KEYS = (*VEHICLE_DAY_KEYS, "rowkey", "epoch_s")

# Order-preserving key prefix for a 46,656-second span: all but the last three base-36 digits.
KEY_SPAN_SQL = f"left(rowkey, length(vin) + {TIME_DIGITS - 3})"

# Window specs over the frames of a slice, and over the slice summaries of a day.
SLICE = "PARTITION BY slice"
DAY = "PARTITION BY vin, stat_date"
IN_SLICE = f"{SLICE} ORDER BY rowkey"
IN_DAY = f"{DAY} ORDER BY slice"
ROWS_THROUGH_CURRENT = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
ROWS_BEFORE_CURRENT = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

_SLICE_START_SQL = f"""
    CASE WHEN rowkey < day_start THEN {KEY_SPAN_SQL} WHEN rowkey < day_end THEN day_start
         ELSE greatest({KEY_SPAN_SQL}, day_start, day_end) END"""


def repartition_by_slice(frames: DataFrame) -> DataFrame:
    """Add ``slice`` and repartition by it. With one key per second, a slice has at most 86,400.

    The optimizer barrier lets the rows and their summaries reuse one shuffle instead of computing
    the frames twice. It also prevents column pruning, so select only the required columns first.
    """
    day_start, day_end = (
        rowkey(
            "vin",
            expr(
                f"greatest(unix_date(stat_date) + {day_offset}, 0L) * {SECONDS_PER_DAY}"
            ),
        )
        for day_offset in (0, 1)
    )
    return (
        frames.withColumns({"day_start": day_start, "day_end": day_end})
        .selectExpr(
            *frames.columns,
            f"struct(vin, stat_date, {_SLICE_START_SQL} AS start) AS slice",
        )
        .repartition("slice")
        .select(
            "slice",
            with_optimizer_barrier(expr(f"struct({', '.join(frames.columns)})")),
        )
    )


def with_boundary_state(
    sliced_frames: DataFrame,
    compute_state: Callable[[DataFrame], DataFrame],
    **summary_aggs: str,
) -> DataFrame:
    """Join state from the day's other slices onto the output of :func:`repartition_by_slice`.

    ``compute_state`` receives the ``summary_aggs`` of every slice in a multi-slice day, and returns
    ``slice`` and the columns to add. The added columns are null for single-slice days.
    """
    slice_summaries = (
        sliced_frames.groupBy("slice")
        .agg(
            *(
                expr(f"{aggregate} AS {name}")
                for name, aggregate in summary_aggs.items()
            )
        )
        .selectExpr("*", "slice.vin", "slice.stat_date")
        .selectExpr("*", f"count(*) OVER ({DAY}) AS slices")
    )
    return sliced_frames.join(
        compute_state(slice_summaries.filter("slices > 1")), "slice", "left"
    )
