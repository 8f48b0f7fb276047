"""Build trips between a day's rest periods and compute the net charge transferred on each."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    count,
    expr,
    first,
    isnotnull,
    lead,
    least,
    lit,
    posexplode,
    size,
    struct,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from celldrift.functions import arrays
from celldrift.functions.lines import snap_to_zero
from celldrift.operators.frames import with_event_time
from celldrift.operators.models import join_by_model
from celldrift.operators.slices import (
    ROWS_BEFORE_CURRENT,
    FRAME_KEYS,
    IN_DAY,
    IN_SLICE,
    ROWS_THROUGH_CURRENT,
    VEHICLE_DAY_KEYS,
    repartition_by_slice,
    with_boundary_state,
)
from celldrift.rules import CapacityRules

SECONDS_PER_HOUR = 3600


def build_trips(rests: DataFrame) -> DataFrame:
    """Return one trip per pair of consecutive same-day rests, ``rowkey`` up to ``until_rowkey``."""
    day_window = Window.partitionBy(*VEHICLE_DAY_KEYS).orderBy("run_no")
    return rests.select(
        *VEHICLE_DAY_KEYS,
        "rest_no",
        "declare_type",
        col("last_rowkey").alias("rowkey"),
        lead("first_rowkey").over(day_window).alias("until_rowkey"),
        col("last_frame").alias("start_frame"),
        lead("first_frame").over(day_window).alias("end_frame"),
    ).filter(isnotnull("until_rowkey"))


def _compute_trip_boundary_state(slices: DataFrame) -> DataFrame:
    """Return, per slice, the next frame's time and the end of the last trip started before it."""
    return slices.selectExpr(
        "slice",
        f"lead(first_s) OVER ({IN_DAY}) AS later_s",
        f"max(last_end) OVER ({IN_DAY} {ROWS_BEFORE_CURRENT}) AS earlier_end",
    )


def _build_timeline(trips: DataFrame, currents: DataFrame) -> DataFrame:
    """Union trips and current readings, adding the latest ``trip_end`` and reading durations."""
    window_spec = f"{IN_SLICE}, rest_no NULLS LAST"
    timeline = repartition_by_slice(
        trips.unionByName(currents, allowMissingColumns=True)
    ).selectExpr(
        "*",
        f"max(until_rowkey) OVER ({window_spec} {ROWS_THROUGH_CURRENT}) AS trip_end",
        # A trip row sorts just before its first frame, so the next frame is one or two rows ahead.
        f"coalesce(lead(epoch_s) OVER ({window_spec}), lead(epoch_s, 2) OVER ({window_spec})) AS next_s",
    )
    return with_boundary_state(
        timeline,
        _compute_trip_boundary_state,
        first_s="min_by(epoch_s, rowkey) FILTER (WHERE epoch_s IS NOT NULL)",
        last_end="max(until_rowkey)",
    ).withColumns(
        {
            "trip_end": coalesce("trip_end", "earlier_end"),
            "held_s": coalesce("next_s", "later_s") - col("epoch_s"),
        }
    )


def with_amp_hours(
    trips: DataFrame, frames: DataFrame, pack_models: DataFrame
) -> DataFrame:
    """Add each trip's net ``amp_hours`` and its fraction of pack capacity, ``capacity_share``.

    Every frame with a current reading is used, even if invalid or late, and its current is assumed
    constant until the next frame. Trips are unioned and sorted with the day's frames to avoid a
    range join, which would pair every trip with every frame of the day.
    """
    currents = (
        with_event_time(frames)
        .select(*FRAME_KEYS, "total_current")
        .dropna(subset=["stat_date", "total_current"])
        .distinct()
    )
    passthrough_columns = [
        name for name in trips.columns if name not in VEHICLE_DAY_KEYS
    ]
    amp_hours = F.sum(col("total_current") * col("held_s")) / SECONDS_PER_HOUR
    trip_totals = (
        _build_timeline(trips, currents)
        .filter("rowkey < trip_end")
        .groupBy(*VEHICLE_DAY_KEYS, "trip_end")
        .agg(
            *(
                first(name, ignorenulls=True).alias(name)
                for name in passthrough_columns
            ),
            snap_to_zero(amp_hours).alias("amp_hours"),
            F.sum("held_s").alias("span_s"),
            F.max("held_s").alias("longest_gap_s"),
        )
    )
    capacities = pack_models.select("declare_type", "capacity_ah")
    capacity_share = coalesce(try_divide("amp_hours", "capacity_ah"), lit(0.0))
    return join_by_model(trip_totals, capacities, "left").withColumn(
        "capacity_share", capacity_share
    )


def with_end_socs(
    trips: DataFrame, convert: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Add ``start_socs`` and ``end_socs``, the ``cell_soc`` from ``convert`` at each trip end."""
    trips = trips.drop("declare_type")
    for frame_column, soc_column in (
        ("start_frame", "start_socs"),
        ("end_frame", "end_socs"),
    ):
        converted = convert(trips.select("*", f"{frame_column}.*"))
        trips = converted.select(*trips.columns, col("cell_soc").alias(soc_column))
    return trips


def estimate_relative_capacities(trips: DataFrame, rules: CapacityRules) -> DataFrame:
    """Estimate each cell's ``relative_capacity``, with a ``status`` and supporting trip totals.

    Expects the output of :func:`with_end_socs`. The estimate is the inverse of the least-squares
    ratio of the cell's SOC swings to its pack's median swings. A trip is used only if the pack's
    swing is large enough and most of its cells have valid readings.
    """
    common_size = least(size("start_socs"), size("end_socs"))
    swings = F.slice(
        zip_with("start_socs", "end_socs", lambda a, b: a - b), 1, common_size
    )
    has_valid_majority = 2 * size(array_compact("swings")) > size("swings")
    pack_stats = struct(
        when(has_valid_majority, arrays.median("swings")).alias("pack_swing")
    )
    is_usable = isnotnull("swing") & (F.abs("pack_swing") >= rules.min_swing)
    cells = (
        trips.select("vin", swings.alias("swings"))
        .select("*", arrays.with_optimizer_barrier(pack_stats))
        .select("vin", "pack_swing", posexplode("swings").alias("index", "swing"))
        .withColumn("pack_swing", when(is_usable, col("pack_swing")))
        .groupBy("vin", (col("index") + 1).alias("cell"))
        .agg(
            count("pack_swing").alias("trips"),
            zeroifnull(F.sum(F.abs("pack_swing"))).alias("cycled_percent"),
            expr(
                "try_divide(sum(pack_swing * pack_swing), sum(pack_swing * swing)) AS ratio"
            ),
        )
    )
    has_insufficient_data = (col("trips") < rules.min_trips) | (
        col("cycled_percent") < rules.min_cycled
    )
    status = (
        when(has_insufficient_data, "too_little_evidence")
        .when(F.abs(col("ratio") - 1) <= rules.max_gap, "estimated")
        .otherwise("inconsistent")
    )
    estimate = when(status == "estimated", col("ratio"))
    return cells.withColumns({"relative_capacity": estimate, "status": status}).drop(
        "ratio"
    )
