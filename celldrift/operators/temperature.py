"""Trends and streaks in the daily temperature probe deviations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    bround,
    coalesce,
    col,
    collect_set,
    date_add,
    datediff,
    expr,
    first,
    flatten,
    isnotnull,
    lag,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    transform,
    when,
)

from celldrift.functions import arrays
from celldrift.functions.lines import first_day_reaching, fit_line
from celldrift.operators.series import centred_moving_average
from celldrift.operators.suspects import probe_deviation_array
from celldrift.rules import TemperatureRules


def _worst_reliable_probe() -> Column:
    """Return the reliable probe with the largest absolute value in ``last_probes``, or 0 if none."""

    def abs_if_reliable(value: Column, index: Column) -> Column:
        return when(~array_contains("unreliable", index), F.abs(value))

    worst_probe = arrays.argmax_position(transform("last_probes", abs_if_reliable))
    return coalesce(worst_probe, lit(0))


def compute_temperature_trends(days: DataFrame, rules: TemperatureRules) -> DataFrame:
    """Return each vehicle's worst probe and the date its ``max_diff`` trend becomes critical.

    A vehicle is flagged if the trend becomes critical within the horizon, or if it has reached the
    peak limit and its last deviation is no lower than its first after rounding. Unflagged vehicles
    get zeros for the temperatures and probe.
    """
    vehicle_window = Window.partitionBy("vin").orderBy("stat_date")
    points = days.filter(isnotnull("max_diff")).select(
        "vin",
        "stat_date",
        "max_diff",
        probe_deviation_array(days).alias("probes"),
        centred_moving_average("max_diff", vehicle_window).alias("smoothed"),
        datediff("stat_date", first("stat_date").over(vehicle_window)).alias("day"),
    )
    null_probe_indices = transform(
        "probes", lambda value, index: when(value.isNull(), index)
    )
    vehicle_stats = points.groupBy("vin").agg(
        F.min("stat_date").alias("start_date"),
        F.max("stat_date").alias("end_date"),
        min_by("max_diff", "day").alias("first_diff"),
        max_by("max_diff", "day").alias("last_diff"),
        F.max("max_diff").alias("peak"),
        fit_line("day", "smoothed").alias("line"),
        max_by("probes", "day").alias("last_probes"),
        array_compact(flatten(collect_set(null_probe_indices))).alias("unreliable"),
    )

    horizon = datediff("end_date", "start_date") + rules.horizon_days
    critical_day = first_day_reaching(col("line"), rules.critical, lit(0), horizon)
    not_improved = bround("first_diff") <= bround("last_diff")
    is_flagged = isnotnull("date30") | (
        (col("peak") >= rules.peak_limit) & not_improved
    )
    return vehicle_stats.withColumn(
        "date30", date_add("start_date", critical_day)
    ).select(
        "vin",
        "start_date",
        "end_date",
        "date30",
        when(is_flagged, col("first_diff")).otherwise(0.0).alias("start_temp"),
        when(is_flagged, col("last_diff")).otherwise(0.0).alias("end_temp"),
        when(is_flagged, _worst_reliable_probe()).otherwise(0).alias("probe"),
    )


def find_worst_probes(history: DataFrame) -> DataFrame:
    """Return the probe with the largest absolute deviation for each vehicle-day.

    ``streak`` counts the consecutive rows for which that probe has been the worst.
    """
    worst_probe = arrays.argmax_position(arrays.abs_values("probes")).alias("probe")
    days = (
        history.select(
            "vin", "stat_date", probe_deviation_array(history).alias("probes")
        )
        .select("*", arrays.with_optimizer_barrier(struct(worst_probe)))
        .filter(isnotnull("probe"))
        .selectExpr(
            "vin", "stat_date", "probe", "element_at(probes, probe) AS deviation"
        )
        .distinct()
    )
    vehicle_window = Window.partitionBy("vin").orderBy("stat_date")
    numbered_days = days.withColumns(
        {
            "row_no": row_number().over(vehicle_window),
            "previous": lag("probe", 1, 0).over(vehicle_window),
        }
    )
    streak_start = F.max(when(expr("probe != previous"), col("row_no"))).over(
        vehicle_window
    )
    return numbered_days.select(
        *days.columns, (col("row_no") - streak_start + 1).alias("streak")
    )
