"""Reshape the daily features into one time series per drifting cell.

A series has one point per day, so its length is bounded by the date range, not by data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    datediff,
    explode,
    get,
    inline_outer,
    isnotnull,
    sort_array,
    struct,
    try_element_at,
)

from celldrift.functions.times import RunDay
from celldrift.operators.joins import lookup_join
from celldrift.operators.suspects import find_drifting_packs
from celldrift.rules import DriftRules

CELL_KEYS = ("vin", "cell")


def cell_date_window() -> WindowSpec:
    """Return a window partitioned by cell and ordered by date."""
    return Window.partitionBy(*CELL_KEYS).orderBy("stat_date")


def centred_moving_average(value_column: str, window: WindowSpec) -> Column:
    """Return the centred three-point moving average, using two points at either end."""
    return avg(value_column).over(window.rowsBetween(-1, 1))


def explode_cell_values(days: DataFrame, cell_list_column: str) -> DataFrame:
    """Explode each day into one row per ``cell`` in ``cell_list_column``, dropping null values."""
    return (
        days.withColumn("cell", explode(cell_list_column))
        .withColumn("value", try_element_at("delta_soc", col("cell")))
        .filter(isnotnull("value"))
    )


def get_drifting_series(
    history: DataFrame, run_day: RunDay, rules: DriftRules, pack_wide: bool = False
) -> DataFrame:
    """Return one row per drifting cell, with its full history as ``points`` sorted by date.

    Packs with pack-wide drift are excluded unless ``pack_wide`` is set.
    """
    drifting_packs = find_drifting_packs(history, run_day, rules)
    if not pack_wide:
        drifting_packs = drifting_packs.filter("NOT pack_wide")
    days = lookup_join(history, drifting_packs.select("vin", "bad_cell_list"), "vin")
    cell_values = explode_cell_values(days, "bad_cell_list")
    points = collect_set(struct("stat_date", "value", "end_mileage"))
    return cell_values.groupBy(*CELL_KEYS).agg(sort_array(points).alias("points"))


def get_drifting_points(
    history: DataFrame, run_day: RunDay, rules: DriftRules
) -> DataFrame:
    """Return one row per point of each drifting cell, excluding packs with pack-wide drift.

    ``day`` is the number of days since the cell's first point. Rows stay partitioned by cell, so
    downstream analyses share one shuffle.
    """
    return (
        get_drifting_series(history, run_day, rules)
        .select(
            *CELL_KEYS,
            get("points.stat_date", 0).alias("origin"),
            inline_outer("points"),
        )
        .withColumn("day", datediff("stat_date", "origin"))
        .drop("origin")
    )
