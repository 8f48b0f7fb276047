"""Estimate each cell's internal resistance from the voltage change across pack current steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    expr,
    flatten,
    isnotnull,
    size,
    struct,
    when,
    zip_with,
)

from celldrift.functions import arrays, packs
from celldrift.functions.lines import snap_to_zero
from celldrift.functions.ranges import in_any_range
from celldrift.operators.dedup import keep_first_per_key, with_reading_hash
from celldrift.operators.frames import (
    all_of,
    build_cell_checks,
    build_probe_checks,
    with_event_time,
)
from celldrift.operators.medians import compute_position_medians
from celldrift.operators.models import with_model_ranges
from celldrift.operators.positions import aggregate_by_cell
from celldrift.operators.register import get_latest_snapshot
from celldrift.operators.slices import FRAME_KEYS, VEHICLE_DAY_KEYS
from celldrift.rules import StepRules

# Frame columns required by the resistance jobs.
MEASUREMENT_COLUMNS = (*FRAME_KEYS, "total_current", "mileage", "vol_units")


def select_plausible_readings(decoded_frames: DataFrame) -> DataFrame:
    """Return ``MEASUREMENT_COLUMNS`` and the ``reading`` deduplication hash of plausible frames.

    This hash identifies stale frames across days and ignores the odometer.
    """
    is_plausible = all_of(
        [
            isnotnull("vin"),
            isnotnull("stat_date"),
            col("total_voltage") != 0,
            arrays.has_no_nulls("vol_units"),
            *build_cell_checks().values(),
            *build_probe_checks().values(),
        ]
    )
    hash_columns = ["bir", "total_current", "motor_voltage"]
    return with_reading_hash(
        with_event_time(decoded_frames).filter(is_plausible), hash_columns
    ).select(*MEASUREMENT_COLUMNS, "reading")


def get_vehicles_with_capacity(vehicle_info: DataFrame) -> DataFrame:
    """Return the model and ``capacity_ah`` of each vehicle whose pack type encodes a capacity."""
    return (
        get_latest_snapshot(vehicle_info, "declare_type", "pkg_type")
        .select(
            "vin",
            "declare_type",
            packs.coded_capacity_ah("pkg_type").alias("capacity_ah"),
        )
        .filter(isnotnull("capacity_ah"))
    )


def clean_frames(decoded_frames: DataFrame) -> DataFrame:
    """Return ``MEASUREMENT_COLUMNS`` of the earliest plausible frame per vehicle and reading."""
    return keep_first_per_key(
        select_plausible_readings(decoded_frames), ["vin", "reading"], "rowkey"
    ).drop("reading")


def compute_day_coverage(steps: DataFrame, rules: StepRules) -> DataFrame:
    """Return each vehicle-day's break and non-break step counts, and whether each qualifies it."""
    break_count = col("break_count")
    non_break_count = col("run_frames")
    return steps.select(
        *VEHICLE_DAY_KEYS,
        (break_count + non_break_count).alias("step_count"),
        break_count,
        non_break_count,
        (break_count >= rules.min_count).alias("qualifies_by_breaks"),
        (non_break_count >= rules.min_count).alias("qualifies_by_frames"),
    ).distinct()


def with_resistance(steps: DataFrame, same_sign: bool = False) -> DataFrame:
    """Add ``resistance`` and ``median_res``, dropping steps where any cell's resistance is zero."""
    if same_sign:
        steps = steps.filter(
            packs.all_cells_same_direction("vol_units", "next_vol_units")
        )
    summary = struct(
        arrays.median("resistance").alias("median_res"),
        (~array_contains("resistance", 0.0)).alias("complete"),
    )
    return (
        steps.withColumn(
            "resistance",
            packs.cell_resistances("vol_units", "next_vol_units", "step_a"),
        )
        .select("*", arrays.with_optimizer_barrier(summary))
        .filter("complete")
        .drop("complete")
    )


def build_resistance_frames(
    steps: DataFrame, model_ranges: DataFrame, rules: StepRules
) -> DataFrame:
    """Compute resistances for the usable steps of qualifying days.

    ``in_range`` indicates whether the pack median is within one of the model's resistance ranges.
    """
    day_qualifies = col(rules.qualify_by) >= rules.min_count
    usable_steps = steps.filter(
        day_qualifies & ~col("is_break") & (size("vol_units") <= rules.max_cells)
    )
    resistance_frames = with_model_ranges(
        with_resistance(usable_steps, rules.same_sign), model_ranges, "resistance"
    )
    return resistance_frames.withColumn(
        "in_range", in_any_range(col("median_res"), "resistance_ranges")
    )


def _compute_deviations(resistance_frames: DataFrame) -> DataFrame:
    deviations = expr("transform(resistance, milliohm -> milliohm - median_res)")
    return resistance_frames.filter("in_range").withColumn("delta_res", deviations)


def compute_resistance_features(resistance_frames: DataFrame) -> DataFrame:
    """Compute ``delta_res``, each cell's exact daily median deviation from the pack median.

    Also returns the mileage at the first and last frame (0 if null) and the frame count.
    """
    odometer = expr("struct(rowkey, coalesce(mileage, 0D) AS mileage)")
    frames = _compute_deviations(resistance_frames).withColumns(
        {"earliest": odometer, "latest": odometer}
    )
    cell_medians = compute_position_medians(
        frames, "delta_res", earliest="min", latest="max"
    )
    return cell_medians.groupBy(*VEHICLE_DAY_KEYS).agg(
        expr("min(earliest).mileage AS start_mileage"),
        expr("max(latest).mileage AS end_mileage"),
        expr("max(num) AS num"),
        expr("sort_array(collect_list(struct(position, median))).median AS delta_res"),
    )


def compute_daily_cell_medians(resistance_frames: DataFrame) -> DataFrame:
    """Compute the exact median resistance and deviation per vehicle-day and cell."""
    interleaved = flatten(zip_with("resistance", "delta_res", lambda a, b: array(a, b)))
    medians = compute_position_medians(
        _compute_deviations(resistance_frames).withColumn("both", interleaved), "both"
    )
    names = ("median_resistance", "median_deviation")
    median_aggs = (
        F.max(when(col("position") % 2 == parity, col("median"))) for parity in (0, 1)
    )
    return medians.groupBy(
        *VEHICLE_DAY_KEYS, expr("int(position DIV 2 + 1) AS cell")
    ).agg(
        F.max("num").alias("num"),
        *(snap_to_zero(value).alias(name) for name, value in zip(names, median_aggs)),
    )


def compute_approx_cell_medians(
    resistance_frames: DataFrame, accuracy: int
) -> DataFrame:
    """Approximate each cell's median deviation over all days, with rank error ``1 / accuracy``.

    Sketches are built per partition and merged, so high-volume vehicles need no extra memory.
    """
    return aggregate_by_cell(
        _compute_deviations(resistance_frames),
        ["vin"],
        "delta_res",
        median_deviation=f"percentile_approx({{0}}, 0.5D, {accuracy:d})",
    )
