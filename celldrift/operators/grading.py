"""Grade drifting cells by severity level and evaluate the five high-risk rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    date_add,
    datediff,
    expr,
    first,
    greatest,
    isnotnull,
    isnull,
    lag,
    least,
    negative,
    struct,
    try_divide,
    when,
)

from celldrift.functions.lines import first_day_reaching, fit_line
from celldrift.functions.times import RunDay, days_before
from celldrift.operators.inflection import find_inflections
from celldrift.operators.series import (
    CELL_KEYS,
    cell_date_window,
    centred_moving_average,
)
from celldrift.rules import DriftRules

QUIET = -1
RAISED = 0
HIGH = 1
HEADING_FOR_CRITICAL = 2
CRITICAL = 3
RECOVERED = 4

RISK_FLAG_COLUMNS = ("judge_1", "judge_2", "judge_3", "judge_4", "judge_5")


def _recent_value(run_day: RunDay, rules: DriftRules) -> Column:
    return when(
        col("stat_date") >= days_before(run_day, rules.recent_days), col("value")
    )


def compute_cell_levels(
    points: DataFrame, run_day: RunDay, rules: DriftRules
) -> DataFrame:
    """Compute each cell's ``level``, recent peak (``max_soc``) and critical date (``date30``).

    A sharp drop within the look-back window means that the pack was balanced or repaired, and
    takes precedence over all other conditions.
    """
    window_start = days_before(run_day, rules.look_back_days)
    date_window = cell_date_window()
    previous_max = greatest(
        lag("value", 1).over(date_window), lag("value", 2).over(date_window)
    )
    lookback_points = points.filter(col("stat_date") >= window_start).withColumns(
        {
            "day": datediff("stat_date", window_start),
            "recent": _recent_value(run_day, rules),
            "drop": previous_max - col("value"),
            "smoothed": centred_moving_average("value", date_window),
        }
    )
    cell_stats = lookback_points.groupBy(*CELL_KEYS).agg(
        F.max("drop").alias("drop"),
        F.max("recent").alias("peak"),
        F.min(when(col("recent") >= rules.critical, col("day"))).alias("critical_day"),
        F.max("day").alias("last_day"),
        fit_line("day", "smoothed").alias("line"),
    )

    last_day = col("last_day")
    peak = col("peak")
    level = col("level")
    projected_day = first_day_reaching(
        col("line"), rules.critical, last_day, last_day + rules.horizon_days
    )
    level_expr = (
        when(col("drop") >= rules.recovery_drop, RECOVERED)
        .when(isnotnull("critical_day"), CRITICAL)
        .when(
            (peak >= rules.peak_limit) & isnotnull("projected_day"),
            HEADING_FOR_CRITICAL,
        )
        .when(peak >= rules.peak_limit, HIGH)
        .when(peak >= rules.warn_limit, RAISED)
        .otherwise(QUIET)
    )
    days_to_critical = when(level == CRITICAL, col("critical_day")).when(
        level == HEADING_FOR_CRITICAL, col("projected_day")
    )
    return (
        cell_stats.withColumn("projected_day", projected_day)
        .withColumn("level", level_expr)
        .select(
            *CELL_KEYS,
            "level",
            date_add(window_start, days_to_critical).alias("date30"),
            when(level == QUIET, 0.0).otherwise(peak).alias("max_soc"),
        )
    )


def _with_mileage_rises(points: DataFrame, rules: DriftRules) -> DataFrame:
    """Add each point's rise above the trailing minimum over the short and long mileage windows.

    Range frames over the odometer avoid a pairwise comparison. A cell that is not healthy at its
    first point is assumed to have risen from 0 at 0 km.
    """
    # Convert to whole tenths of a km so that distance comparisons are exact.
    odometer_df = points.withColumn("odometer", F.round(F.round("end_mileage", 1) * 10))
    mileage_order = (asc_nulls_last("end_mileage"), "stat_date")
    first_value = first("value").over(
        Window.partitionBy(*CELL_KEYS).orderBy(*mileage_order)
    )
    min_at_odometer = F.min("value").over(
        Window.partitionBy(*CELL_KEYS, "odometer").orderBy(*mileage_order)
    )
    odometer_window = Window.partitionBy(*CELL_KEYS).orderBy("odometer")

    def rise_within(km: int) -> Column:
        trailing_min = F.min("value").over(
            odometer_window.rangeBetween(1 - km * 10, -1)
        )
        origin_value = when(
            (first_value >= rules.healthy_below) & (F.abs("odometer") < km * 10), 0.0
        )
        baseline = least(min_at_odometer, trailing_min, origin_value)
        return when(isnull("odometer"), 0.0).otherwise(col("value") - baseline)

    return odometer_df.withColumns(
        {
            "short_rise": rise_within(rules.short_km),
            "long_rise": rise_within(rules.long_km),
        }
    )


def _as_flag(condition: Column) -> Column:
    return when(condition, 1).otherwise(0)


def _mileage_risk_flags(rules: DriftRules) -> list[Column]:
    return [
        _as_flag(F.max("short_rise") > rules.short_rise).alias("judge_3"),
        _as_flag(F.max("long_rise") > rules.long_rise).alias("judge_4"),
    ]


def compute_mileage_rises(points: DataFrame, rules: DriftRules) -> DataFrame:
    """Compute each cell's maximum rise within the short and long mileage windows."""
    return (
        _with_mileage_rises(points, rules)
        .groupBy(*CELL_KEYS)
        .agg(
            F.max("short_rise").alias(f"rise_{rules.short_km}"),
            F.max("long_rise").alias(f"rise_{rules.long_km}"),
            *_mileage_risk_flags(rules),
        )
    )


def _has_steep_rise_since_onset(rules: DriftRules) -> Column:
    """Return an aggregate testing if the rise per 100 km from onset to first peak is too steep."""
    since_onset = expr("stat_date >= bad_day AND end_mileage IS NOT NULL")
    sort_cols = ("end_mileage", "stat_date", "value")
    first_point = F.min(when(since_onset, struct(*sort_cols)))
    peak_point = F.min(when(since_onset, struct(negative("value"), *sort_cols)))
    rise = peak_point["value"] - first_point["value"]
    rise_per_100_km = (
        try_divide(rise, peak_point["end_mileage"] - first_point["end_mileage"]) * 100
    )
    return coalesce(rise_per_100_km > rules.young_rise_per_100_km, rise > 0)


def compute_risk_flags(
    points: DataFrame, run_day: RunDay, rules: DriftRules
) -> DataFrame:
    """Compute each cell's inflection, ``RISK_FLAG_COLUMNS`` (1 or 0) and ``high_risk`` (any set).

    In order, the flags indicate: a very high recent value; a high recent value after a low-mileage
    onset; a rise within the short mileage window; a rise within the long mileage window; a steep
    rise after a low-mileage onset.
    """
    inflections = find_inflections(points, rules)
    recent_peak = F.max(_recent_value(run_day, rules))
    is_early_onset = first("bad_mileage") < rules.young_km
    return (
        _with_mileage_rises(points, rules)
        .join(inflections.hint("merge"), list(CELL_KEYS))
        .groupBy(*CELL_KEYS)
        .agg(
            *(
                first(name).alias(name)
                for name in inflections.columns
                if name not in CELL_KEYS
            ),
            _as_flag(recent_peak > rules.risky_above).alias("judge_1"),
            _as_flag(is_early_onset & (recent_peak > rules.young_risky_above)).alias(
                "judge_2"
            ),
            *_mileage_risk_flags(rules),
            _as_flag(is_early_onset & _has_steep_rise_since_onset(rules)).alias(
                "judge_5"
            ),
        )
        .withColumn("high_risk", greatest(*RISK_FLAG_COLUMNS) == 1)
    )


def grade_cells(points: DataFrame, run_day: RunDay, rules: DriftRules) -> DataFrame:
    """Return the level and risk flags of every cell whose level is not ``QUIET``."""
    abnormal_cells = compute_cell_levels(points, run_day, rules).filter(
        col("level") != QUIET
    )
    return abnormal_cells.join(
        compute_risk_flags(points, run_day, rules).hint("merge"), list(CELL_KEYS)
    )
