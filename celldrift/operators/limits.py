"""Evaluate every combination of the three screening thresholds in one pass over the daily data.

A rule excludes a vehicle if it has too few days at ``day_limit`` and its peak is too low. Both
values are small integers, so the fleet is aggregated into a histogram of them, and each rule's
counts come from that histogram's cumulative sums. Vehicles are never joined with rules, and the
size of every table after the histogram depends only on the threshold ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    floor,
    least,
    lit,
    sequence,
    zeroifnull,
)

RULE_COLUMNS = ("min_days", "day_limit", "peak_limit")

# Maps each count column to the SQL condition for the selected vehicles that it counts.
_OUTCOME_CONDITIONS = {
    "suspects": "true",
    "confirmed": "label = 1",
    "false_alarms": "label = 0",
}


def _count_by_exclusion_thresholds(
    peaks: DataFrame, labels: DataFrame, max_limit: int
) -> DataFrame:
    """Count vehicles per ``day_limit`` by the lowest other two thresholds that exclude them."""
    levels = collect_list(floor(least("max_diff", lit(max_limit))).cast("int"))
    vehicles = peaks.filter("max_diff >= 1").groupBy("vin").agg(levels.alias("levels"))
    return (
        vehicles.join(labels, "vin", "left")
        .withColumn("day_limit", explode(sequence(lit(1), array_max("levels"))))
        .groupBy(
            expr("size(filter(levels, level -> level >= day_limit)) + 1 AS min_days"),
            "day_limit",
            expr("array_max(levels) + 1 AS peak_limit"),
        )
        .agg(
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in _OUTCOME_CONDITIONS.items()
            )
        )
    )


def evaluate_screening_rules(
    peaks: DataFrame, labels: DataFrame, max_days: int, max_limit: int
) -> DataFrame:
    """Count suspects, confirmed faults, false alarms and missed faults per ``RULE_COLUMNS``.

    ``peaks`` has one row per vehicle and day of the window, and ``labels`` has one per vehicle.
    """
    rule_grid = (
        peaks.sparkSession.range(1, max_days + 1, numPartitions=1)
        .selectExpr(
            "int(id) AS min_days", f"explode(sequence(1, {max_limit})) AS day_limit"
        )
        .selectExpr("*", f"explode(sequence(day_limit, {max_limit})) AS peak_limit")
    )
    histogram = (
        _count_by_exclusion_thresholds(peaks, labels, max_limit)
        .unionByName(rule_grid, allowMissingColumns=True)
        .groupBy(*RULE_COLUMNS)
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in _OUTCOME_CONDITIONS))
        .repartition("day_limit")
    )
    total_window = Window.partitionBy("day_limit")
    histogram = histogram.withColumns(
        {f"all_{name}": F.sum(name).over(total_window) for name in _OUTCOME_CONDITIONS}
    )
    for order_col, partition_col in (
        ("min_days", "peak_limit"),
        ("peak_limit", "min_days"),
    ):
        cumulative_window = Window.partitionBy("day_limit", partition_col).orderBy(
            order_col
        )
        histogram = histogram.withColumns(
            {name: F.sum(name).over(cumulative_window) for name in _OUTCOME_CONDITIONS}
        )
    fault_count = labels.select(count_if(col("label") == 1)).scalar()
    return (
        histogram.filter(f"min_days <= {max_days} AND peak_limit <= {max_limit}")
        .selectExpr(
            *RULE_COLUMNS,
            *(f"all_{name} - {name} AS {name}" for name in _OUTCOME_CONDITIONS),
        )
        .withColumn("missed", fault_count - col("confirmed"))
    )


def with_pareto_flag(outcomes: DataFrame) -> DataFrame:
    """Add ``efficient``, which marks the Pareto-optimal rules.

    A rule is efficient if no other confirms more faults with at most as many suspects, or as many
    faults with fewer suspects.
    """
    suspects_window = Window.orderBy("suspects")
    max_confirmed, max_confirmed_with_fewer = (
        F.max("confirmed").over(
            suspects_window.rangeBetween(Window.unboundedPreceding, frame_end)
        )
        for frame_end in (0, -1)
    )
    confirmed = col("confirmed")
    is_improvement = coalesce(confirmed > max_confirmed_with_fewer, lit(True))
    return outcomes.withColumn(
        "efficient", (confirmed == max_confirmed) & is_improvement
    )
