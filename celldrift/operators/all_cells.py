"""Time series, trends and outliers for all cells in the fleet, not just suspect ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    date_add,
    datediff,
    expr,
    first,
    get,
    min_by,
    posexplode_outer,
    size,
    struct,
    when,
    zeroifnull,
)

from celldrift.functions.arrays import has_no_nulls
from celldrift.functions.lines import (
    SLOPE_EPSILON,
    snap_to_zero,
    first_day_reaching,
    fit_line,
)
from celldrift.operators.dedup import deduplicate_and_sort_days, collect_days_by_vehicle
from celldrift.operators.positions import aggregate_by_cell
from celldrift.operators.series import CELL_KEYS, explode_cell_values
from celldrift.rules import DriftRules


def _neighbour_value(offset: int) -> Column:
    return get("points", col("index") + offset)["value"]


def collect_cell_series(history: DataFrame) -> DataFrame:
    """Return one row per cell with data, collecting its non-null values into ``points`` by date.

    Each vehicle's days are shuffled as arrays and transposed after the shuffle. Neighbours are then
    looked up by index, which is much cheaper than sorting one row per cell and day for a window.

    Spark interprets lambdas, so they are only used to extract values and to filter cells with nulls.
    Use an outer generator on ``points``: a non-outer one adds a filter that evaluates it twice.
    """
    non_empty = history.filter("size(delta_soc) > 0")
    vehicles = collect_days_by_vehicle(
        non_empty.select("vin", "stat_date", "end_mileage", "delta_soc")
    )
    transpose_sql = """
        transform(sequence(0, array_max(transform(days, d -> size(d.delta_soc))) - 1),
                  i -> transform(days, d -> get(d.delta_soc, i)))"""
    all_points = arrays_zip("stat_date", "end_mileage", "value")
    non_null_points = F.filter(all_points, lambda point: point["value"].isNotNull())
    points = when(has_no_nulls("value"), all_points).otherwise(non_null_points)
    return (
        vehicles.select("*", "days.stat_date", "days.end_mileage")
        .select("*", posexplode_outer(expr(transpose_sql)).alias("cell", "value"))
        .filter("array_max(value) IS NOT NULL")
        .select("vin", (col("cell") + 1).alias("cell"), points.alias("points"))
    )


def _all_cell_values(history: DataFrame) -> DataFrame:
    """Explode each cell's ``points``, adding ``index`` and the moving average ``smoothed``."""
    prev_value = _neighbour_value(-1)
    next_value = _neighbour_value(1)
    total = zeroifnull(prev_value) + col("value") + zeroifnull(next_value)
    count = expr("least(index + 1, size(points) - 1) - greatest(index - 1, 0) + 1")
    return (
        collect_cell_series(history)
        .select("*", posexplode_outer("points").alias("index", "point"))
        .select(*CELL_KEYS, "points", "index", "point.*")
        .withColumn("smoothed", total / count)
    )


def all_cell_points(history: DataFrame) -> DataFrame:
    """Return every cell's deviations with their moving average and lag-1 and lag-2 differences."""
    changes = (
        (col("value") - _neighbour_value(-lag)).alias(f"change_{lag}") for lag in (1, 2)
    )
    return _all_cell_values(history).select(
        *CELL_KEYS,
        "stat_date",
        "end_mileage",
        col("value").alias("deviation"),
        "smoothed",
        *changes,
    )


def all_cell_trends(history: DataFrame, rules: DriftRules) -> DataFrame:
    """Fit a line to each cell's smoothed values and project when it reaches the critical deviation."""
    origin = expr("points[0].stat_date")
    day_offset = datediff("stat_date", origin)
    trend_lines = (
        _all_cell_values(history)
        .groupBy(*CELL_KEYS)
        .agg(
            first(origin).alias("origin"),
            F.count("*").alias("point_count"),
            F.max(day_offset).alias("last_day"),
            fit_line(day_offset, "smoothed").alias("line"),
        )
    )
    return project_cell_trends(trend_lines, rules)


def project_cell_trends(trend_lines: DataFrame, rules: DriftRules) -> DataFrame:
    """Return each cell's slope, intercept and projected date of reaching the critical deviation.

    ``line`` must be fitted against the number of days since ``origin``.
    """
    last_day = col("last_day")
    crossing_day = first_day_reaching(
        col("line"), rules.critical, last_day, last_day + rules.horizon_days
    )
    return trend_lines.select(
        *CELL_KEYS,
        "point_count",
        snap_to_zero(col("line.slope"), SLOPE_EPSILON).alias("slope"),
        snap_to_zero(col("line.intercept"), SLOPE_EPSILON).alias("intercept"),
        date_add("origin", crossing_day).alias("date30"),
    )


def _select_outlier_cells(vehicle_days: DataFrame, threshold: float) -> DataFrame:
    """Return each vehicle's outlier cells as ``cell_list``, with the selection ``reason``."""
    cell_stats = aggregate_by_cell(
        vehicle_days, ["vin"], "delta_soc", peak="max({0})", total="sum(abs({0}))"
    )
    # Round so that equal totals tie regardless of floating-point summation order.
    sort_key = struct(-F.round("total", 9), "cell")
    vehicles = cell_stats.groupBy("vin").agg(
        collect_list(when(col("peak") > threshold, col("cell"))).alias("over_limit"),
        min_by("cell", sort_key).alias("largest"),
    )
    any_over_limit = size("over_limit") > 0
    return vehicles.select(
        "vin",
        when(any_over_limit, col("over_limit"))
        .otherwise(array("largest"))
        .alias("cell_list"),
        when(any_over_limit, "over_limit").otherwise("largest_mean").alias("reason"),
    )


def get_outlier_series(history: DataFrame, threshold: float) -> DataFrame:
    """Return the series of cells that ever exceeded ``threshold``, or else the vehicle's worst cell.

    Selecting the cells and fetching their values share one scan and one shuffle of the history.
    """
    vehicle_days = deduplicate_and_sort_days(
        history.select("vin", "stat_date", "start_mileage", "delta_soc")
    )
    with_outliers = vehicle_days.join(
        _select_outlier_cells(vehicle_days, threshold).hint("shuffle_hash"), "vin"
    )
    return explode_cell_values(with_outliers, "cell_list").selectExpr(
        *CELL_KEYS, "stat_date", "start_mileage", "value AS deviation", "reason"
    )
