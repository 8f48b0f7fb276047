"""Detect the date and mileage at which a drifting cell began to degrade."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    datediff,
    expr,
    floor,
    isnotnull,
    isnull,
    lag,
    lit,
    log1p,
    min_by,
    posexplode,
    regr_slope,
    struct,
    try_divide,
    when,
)

from celldrift.functions import messages
from celldrift.functions.lines import SLOPE_EPSILON, snap_to_zero
from celldrift.operators.series import CELL_KEYS, cell_date_window
from celldrift.rules import DriftRules

_SLOPE_WINDOW_KEYS = (*CELL_KEYS, "track", "window_no")


def _with_gaps(points: DataFrame) -> DataFrame:
    return points.withColumn(
        "day_before", lag("stat_date").over(cell_date_window())
    ).withColumn("gap_days", datediff("stat_date", "day_before"))


def _with_break_degradation(points: DataFrame, rules: DriftRules) -> DataFrame:
    """Add statistics before and after each gap, and flag a rise across a break as ``degraded``."""
    date_window = cell_date_window()
    gap_stats = _with_gaps(points).withColumns(
        {
            "mileage_before": lag("end_mileage").over(date_window),
            "before_mean": avg("value").over(date_window.rowsBetween(-3, -1)),
            "after_mean": avg("value").over(date_window.rowsBetween(0, 2)),
            "slope_before": regr_slope("value", "day").over(
                date_window.rowsBetween(-6, -1)
            ),
        }
    )
    before_mean = col("before_mean")
    after_mean = col("after_mean")
    slope = col("slope_before")
    rose_from_single_point = (before_mean < rules.healthy_below) & (
        after_mean > rules.warn_limit
    )
    rose_from_stable_baseline = (
        (slope < rules.rising_slope - SLOPE_EPSILON)
        & (before_mean <= rules.warn_limit)
        & (after_mean - before_mean > rules.break_rise)
    )
    has_risen = when(slope.isNull(), rose_from_single_point).otherwise(
        rose_from_stable_baseline
    )
    return gap_stats.withColumn(
        "degraded", (col("gap_days") > rules.break_days) & has_risen
    )


def find_break_points(points: DataFrame, rules: DriftRules) -> DataFrame:
    """Return one row per break (long gap) in a cell's data, flagging degradation during it."""
    breaks = _with_break_degradation(points, rules).filter(
        col("gap_days") > rules.break_days
    )
    return breaks.select(
        *CELL_KEYS,
        col("stat_date").alias("day_after"),
        "day_before",
        "gap_days",
        "mileage_before",
        "before_mean",
        "after_mean",
        snap_to_zero(col("slope_before"), SLOPE_EPSILON).alias("slope_before"),
        "degraded",
    )


def with_compressed_days(points: DataFrame, rules: DriftRules) -> DataFrame:
    """Add ``compressed_day``, a day index in which each break counts as a single day."""
    gap_days = coalesce("gap_days", lit(0))
    step = when(gap_days > rules.break_days, 1).otherwise(gap_days)
    return _with_gaps(points).withColumn(
        "compressed_day", F.sum(step).over(cell_date_window())
    )


def slope_windows(points: DataFrame, rules: DriftRules) -> DataFrame:
    """Compute each cell's slope over two tracks of tumbling windows, offset by half a window.

    ``quotient`` is the absolute ratio of a slope to the previous slope in the same track.
    ``onset`` is the date and mileage at which the window's initial flat segment ends.
    """
    day = col("compressed_day")
    window_numbers = (
        floor((day - shift) / rules.window_days)
        for shift in (0, rules.window_days // 2)
    )
    windowed_points = (
        with_compressed_days(points, rules)
        .select(
            "*",
            posexplode(array(*window_numbers).cast("array<int>")).alias(
                "track", "window_no"
            ),
        )
        .filter("window_no >= 0")
        .withColumn("track", col("track") + 1)
    )

    expanding_window = Window.partitionBy(*_SLOPE_WINDOW_KEYS).orderBy("stat_date")
    slope = regr_slope("value", "compressed_day")
    flat_end = when(
        F.abs(slope.over(expanding_window)) <= rules.flat_slope + SLOPE_EPSILON,
        struct(
            "stat_date",
            F.max("end_mileage").over(expanding_window).alias("end_mileage"),
        ),
    )
    first_point = F.min(struct("stat_date", "end_mileage"))
    window_stats = (
        windowed_points.withColumn("flat_end", flat_end)
        .groupBy(*_SLOPE_WINDOW_KEYS)
        .agg(
            F.min("stat_date").alias("first_day"),
            F.max("stat_date").alias("last_day"),
            count("*").alias("point_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            snap_to_zero(slope, SLOPE_EPSILON).alias("slope"),
            coalesce(F.max("flat_end"), first_point).alias("onset"),
        )
    )

    previous_slope = lag("slope").over(
        Window.partitionBy(*CELL_KEYS, "track").orderBy("window_no")
    )
    changed_from_flat = (previous_slope == 0) & (col("slope") != 0)
    slope_ratio = when(changed_from_flat, float("inf")).otherwise(
        F.abs(try_divide("slope", previous_slope))
    )
    is_early_rise = (
        (col("window_no") == 0)
        & (col("min_value") < rules.healthy_below)
        & (expr("max_value - min_value") > rules.early_rise)
    )
    track_count = count("*").over(Window.partitionBy(*CELL_KEYS, "window_no"))
    return (
        window_stats.withColumn("tracks", track_count)
        .filter("tracks = 2")
        .withColumns({"quotient": slope_ratio, "early": is_early_rise})
        .drop("tracks")
    )


def find_inflections(points: DataFrame, rules: DriftRules) -> DataFrame:
    """Return each cell's onset (``bad_day``, ``bad_mileage``) and how it was detected."""
    point_before_break = expr(
        "struct(day_before AS stat_date, mileage_before AS end_mileage)"
    )
    cell_stats = (
        _with_break_degradation(points, rules)
        .groupBy(*CELL_KEYS)
        .agg(
            (F.min("value") >= rules.warn_limit).alias("always_high"),
            F.min(struct("stat_date", "end_mileage")).alias("first_point"),
            F.min(when(col("degraded"), point_before_break)).alias("break_onset"),
        )
    )

    is_candidate = col("early") | (col("slope") > rules.rising_slope + SLOPE_EPSILON)
    # Round the logarithm so that ratios differing only by floating-point noise tie.
    log_slope_ratio = coalesce(F.round(log1p("quotient"), 9), lit(-1.0))
    sort_key = struct(~col("early"), -log_slope_ratio, "track", "window_no")
    slope_onsets = (
        slope_windows(points, rules)
        .groupBy(*CELL_KEYS)
        .agg(
            count("*").alias("window_count"),
            min_by("onset", when(is_candidate, sort_key)).alias("slope_onset"),
        )
    )

    def build_inflection(inflection_type: str, point_col: str) -> Column:
        return struct(
            lit(inflection_type).alias("inflection_type"),
            expr(f"{point_col}.stat_date AS bad_day"),
            expr(f"{point_col}.end_mileage AS bad_mileage"),
        )

    inflection = (
        when(
            col("always_high"),
            build_inflection(messages.DEGRADED_FROM_START, "first_point"),
        )
        .when(
            isnotnull("break_onset"),
            build_inflection(messages.DEGRADED_DURING_GAP, "break_onset"),
        )
        .when(
            isnull("window_count"),
            build_inflection(messages.SINGLE_WINDOW, "first_point"),
        )
        .when(
            isnull("slope_onset"),
            build_inflection(messages.NO_INFLECTION, "first_point"),
        )
        .otherwise(build_inflection(messages.INFLECTION_FOUND_BY_SLOPE, "slope_onset"))
    )
    joined_df = cell_stats.join(slope_onsets.hint("merge"), list(CELL_KEYS), "left")
    return joined_df.withColumn("found", inflection).select(*CELL_KEYS, "found.*")
