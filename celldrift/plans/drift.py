"""Diagnostic jobs for each step of the cell drift analysis.

These expose the intermediate results behind the weekly warnings, so engineers can trace how a
cell was graded. ``run_day`` defaults to the day after the latest stored feature.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from celldrift.functions.times import Day
from celldrift.operators import fitting, grading, inflection
from celldrift.operators.register import with_model_columns
from celldrift.operators.series import (
    CELL_KEYS,
    get_drifting_points,
    get_drifting_series,
)
from celldrift.operators.suspects import (
    explode_drifting_cells,
    find_drifting_packs,
    summarize_recent_activity,
)
from celldrift.rules import DriftRules
from celldrift.sources.tables import read_history, read_vehicle_info, read_table

__all__ = [
    "sigma_clipped_cells",
    "bad_cells",
    "pack_inconsistency",
    "soc_levels",
    "time_break_points",
    "slope_windows",
    "soc_inflection",
    "mileage_window_rise",
    "soc_judges",
    "robust_cell_trend",
    "degradation_phases",
]


def _load_drifting_points(
    spark: SparkSession, data_dir: str, run_day: Day | None, rules: DriftRules
) -> tuple[DataFrame, date]:
    history, day = read_history(spark, data_dir, "soc_history", run_day)
    return get_drifting_points(history, day, rules), day


def sigma_clipped_cells(
    spark: SparkSession, data_dir: str, sigmas: float = 3.0, margin: float = 0.5
) -> DataFrame:
    """Find outlier cells within each pack, well before they reach a fixed threshold.

    One outlier inflates the pack's standard deviation and masks others, so clipping is iterative.
    ``round_no`` is the iteration that removed a cell, and ``core_mean`` is the mean of the cells
    remaining at the end.
    """
    return fitting.find_sigma_clipped_cells(
        read_table(spark, data_dir, "soc_history"), sigmas, margin
    )


def bad_cells(
    spark: SparkSession,
    data_dir: str,
    run_day: Day | None = None,
    rules: DriftRules = DriftRules(),
) -> DataFrame:
    """List the cells of suspect vehicles that exceeded the limit in the last six weeks."""
    history, day = read_history(spark, data_dir, "soc_history", run_day)
    return explode_drifting_cells(find_drifting_packs(history, day, rules))


def pack_inconsistency(
    spark: SparkSession,
    data_dir: str,
    run_day: Day | None = None,
    rules: DriftRules = DriftRules(),
) -> DataFrame:
    """Report packs excluded from the single-cell warnings for having too many drifting cells."""
    history, day = read_history(spark, data_dir, "soc_history", run_day)
    packs = (
        find_drifting_packs(history, day, rules)
        .filter("pack_wide")
        .select("vin", size("bad_cell_list").alias("bad_count"), "bad_cell_list")
        .join(summarize_recent_activity(history, day, rules), "vin")
    )
    return with_model_columns(packs, read_vehicle_info(spark, data_dir))


def soc_levels(
    spark: SparkSession,
    data_dir: str,
    run_day: Day | None = None,
    rules: DriftRules = DriftRules(),
) -> DataFrame:
    """Classify each drifting cell.

    Levels: 4 recovered, 3 critical, 2 trending to critical, 1 high, 0 elevated, -1 no recent drift.
    """
    points, day = _load_drifting_points(spark, data_dir, run_day, rules)
    return grading.compute_cell_levels(points, day, rules)


def time_break_points(
    spark: SparkSession,
    data_dir: str,
    run_day: Day | None = None,
    rules: DriftRules = DriftRules(),
) -> DataFrame:
    """Check whether each drifting cell degraded during long gaps in its data."""
    points, _ = _load_drifting_points(spark, data_dir, run_day, rules)
    return inflection.find_break_points(points, rules)


def slope_windows(
    spark: SparkSession,
    data_dir: str,
    run_day: Day | None = None,
    rules: DriftRules = DriftRules(),
) -> DataFrame:
    """Compute each drifting cell's slope in overlapping windows, with long gaps collapsed."""
    points, _ = _load_drifting_points(spark, data_dir, run_day, rules)
    return inflection.slope_windows(points, rules).drop("onset")


def soc_inflection(
    spark: SparkSession,
    data_dir: str,
    run_day: Day | None = None,
    rules: DriftRules = DriftRules(),
) -> DataFrame:
    """Find the day and mileage at which each drifting cell began to degrade."""
    points, _ = _load_drifting_points(spark, data_dir, run_day, rules)
    return inflection.find_inflections(points, rules)


def mileage_window_rise(
    spark: SparkSession,
    data_dir: str,
    run_day: Day | None = None,
    rules: DriftRules = DriftRules(),
) -> DataFrame:
    """Compute each drifting cell's maximum increase in deviation within 50 km and 500 km."""
    points, _ = _load_drifting_points(spark, data_dir, run_day, rules)
    return grading.compute_mileage_rises(points, rules)


def soc_judges(
    spark: SparkSession,
    data_dir: str,
    run_day: Day | None = None,
    rules: DriftRules = DriftRules(),
) -> DataFrame:
    """Evaluate the five risk rules; a drifting cell that matches any of them is high risk."""
    points, day = _load_drifting_points(spark, data_dir, run_day, rules)
    return grading.compute_risk_flags(points, day, rules).select(
        *CELL_KEYS, *grading.RISK_FLAG_COLUMNS, "high_risk"
    )


def robust_cell_trend(
    spark: SparkSession,
    data_dir: str,
    run_day: Day | None = None,
    delta: float = 0.5,
    tolerance: float = 5e-4,
    rules: DriftRules = DriftRules(),
) -> DataFrame:
    """Fit each drifting cell's trend with Huber loss, which is robust to single-day spikes."""
    history, day = read_history(spark, data_dir, "soc_history", run_day)
    series = get_drifting_series(history, day, rules, pack_wide=True)
    return fitting.fit_huber_trends(series, delta, tolerance)


def degradation_phases(
    spark: SparkSession,
    data_dir: str,
    run_day: Day | None = None,
    min_points: int = 5,
    min_gain: float = 2.0,
    rules: DriftRules = DriftRules(),
) -> DataFrame:
    """Fit a piecewise linear trend to each drifting cell to show changes in degradation rate."""
    history, day = read_history(spark, data_dir, "soc_history", run_day)
    series = get_drifting_series(history, day, rules, pack_wide=True)
    return fitting.fit_piecewise_trends(series, min_points, min_gain)
