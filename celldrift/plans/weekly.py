"""Weekly jobs: screen the fleet, grade suspect vehicles and publish warnings.

``run_day`` defaults to the day after the latest stored feature. A run reads only earlier days
and overwrites only its own partition, so any past week can be rerun.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from celldrift.functions.messages import severity
from celldrift.functions.times import Day, as_date, as_partition, date_to_partition
from celldrift.operators import notices
from celldrift.operators.register import get_locations_on_day
from celldrift.operators.slices import VEHICLE_DAY_KEYS
from celldrift.operators.suspects import (
    get_suspect_history,
    with_soc_peak,
    with_temperature_peak,
)
from celldrift.operators.temperature import compute_temperature_trends
from celldrift.plans.alarms import compute_new_pack_warnings
from celldrift.rules import DriftRules, SuspectRule, TemperatureRules
from celldrift.sources.sinks import ParquetTable, publish_run
from celldrift.sources.storage import resolve_output_folder
from celldrift.sources.tables import read_history, read_vehicle_info, read_table

__all__ = [
    "soc_car_filter",
    "soc_warning_details",
    "soc_warnings",
    "temp_car_filter",
    "temp_trend",
    "temp_warnings",
    "warning_feed",
]

ONE_DAY = timedelta(days=1)

SOC_SUSPECT_COLUMNS = (
    *VEHICLE_DAY_KEYS,
    "start_mileage",
    "end_mileage",
    "num",
    "delta_soc",
    "max_diff",
    "car_type",
)


def compute_soc_suspects(
    history: DataFrame, run_day: date, rule: SuspectRule, prefer: Column | None = None
) -> DataFrame:
    """Compute the rows of :func:`soc_car_filter` from a history with a ``max_diff`` column."""
    return get_suspect_history(history, run_day, rule, prefer).select(
        *SOC_SUSPECT_COLUMNS
    )


def compute_temp_suspects(
    history: DataFrame, run_day: date, rule: SuspectRule
) -> DataFrame:
    """Compute the rows of :func:`temp_car_filter` without writing them."""
    return get_suspect_history(with_temperature_peak(history), run_day, rule).drop("pt")


def compute_soc_warnings(
    history: DataFrame, data_dir: str, run_day: date, rules: DriftRules
) -> DataFrame:
    """Compute the rows of :func:`soc_warnings` from the history of suspects or of all vehicles."""
    vehicle_info = read_vehicle_info(history.sparkSession, data_dir)
    return notices.build_cell_warnings(
        notices.build_cell_findings(history, vehicle_info, run_day, rules)
    )


def compute_temp_warnings(
    suspects: DataFrame, data_dir: str, run_day: date, rules: TemperatureRules
) -> DataFrame:
    """Compute the rows of :func:`temp_warnings` from the history of suspect vehicles."""
    vehicle_info = read_vehicle_info(suspects.sparkSession, data_dir)
    trends = compute_temperature_trends(suspects, rules)
    return notices.build_temperature_warnings(trends, vehicle_info, run_day, rules)


def soc_car_filter(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_day: Day | None = None,
    rule: SuspectRule = SuspectRule(),
) -> DataFrame:
    """Return the full daily history of vehicles with a suspicious state-of-charge deviation.

    Overwrites the run day's partition of ``soc_suspects``.
    """
    history, day = read_history(spark, data_dir, "soc_history", run_day)
    path = f"{resolve_output_folder(spark, output_dir)}/soc_suspects"
    return publish_run(
        compute_soc_suspects(with_soc_peak(history), day, rule), path, day
    )


def soc_warning_details(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_day: Day | None = None,
    location_day: Day | None = None,
    rules: DriftRules = DriftRules(),
) -> DataFrame:
    """Grade each suspect's drifting cells, adding inflection point, risk flags, model and location.

    Locations are as of ``location_day``, which defaults to the day before the run. Overwrites the
    run day's partition of ``soc_warning_details``.
    """
    history, day = read_history(spark, data_dir, "soc_history", run_day)
    vehicle_info = read_vehicle_info(spark, data_dir)
    findings = notices.build_cell_findings(history, vehicle_info, day, rules)
    locations = read_table(spark, data_dir, "vehicle_locations")
    day_locations = get_locations_on_day(
        locations, as_date(location_day or day - ONE_DAY)
    )
    path = f"{resolve_output_folder(spark, output_dir)}/soc_warning_details"
    return publish_run(
        notices.build_cell_warning_details(findings, day_locations), path, day
    ).drop("pt")


def soc_warnings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_day: Day | None = None,
    rules: DriftRules = DriftRules(),
) -> DataFrame:
    """Publish service desk warnings for drifting cells that have not recovered.

    Overwrites the run day's partition of ``soc_warnings``.
    """
    history, day = read_history(spark, data_dir, "soc_history", run_day)
    path = f"{resolve_output_folder(spark, output_dir)}/soc_warnings"
    return publish_run(
        compute_soc_warnings(history, data_dir, day, rules), path, day
    ).drop("pt")


def temp_car_filter(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_day: Day | None = None,
    rule: SuspectRule = SuspectRule(),
) -> DataFrame:
    """Return the full daily history of vehicles with a suspicious probe deviation.

    Overwrites the partition of ``temp_suspects`` for the day before the run.
    """
    history, day = read_history(spark, data_dir, "temp_history", run_day)
    suspects = compute_temp_suspects(history, day, rule)
    return publish_run(
        suspects,
        f"{resolve_output_folder(spark, output_dir)}/temp_suspects",
        day - ONE_DAY,
    )


def temp_trend(
    spark: SparkSession,
    data_dir: str,
    run_day: Day | None = None,
    rules: TemperatureRules = TemperatureRules(),
) -> DataFrame:
    """Fit a trend to each suspect's temperature deviation and forecast when it becomes critical."""
    history, day = read_history(spark, data_dir, "temp_history", run_day)
    return compute_temperature_trends(compute_temp_suspects(history, day, rules), rules)


def temp_warnings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_day: Day | None = None,
    rules: TemperatureRules = TemperatureRules(),
) -> DataFrame:
    """Publish warnings for probe deviations that are critical, forecast to be, or worsening.

    Overwrites the partition of ``temp_warnings`` for the day before the run.
    """
    history, day = read_history(spark, data_dir, "temp_history", run_day)
    warnings = compute_temp_warnings(
        compute_temp_suspects(history, day, rules), data_dir, day, rules
    )
    path = f"{resolve_output_folder(spark, output_dir)}/temp_warnings"
    return publish_run(warnings, path, day - ONE_DAY).drop("pt")


def _overwrite_feed_partitions(
    path: str, source: str, warnings: DataFrame, days: DataFrame
) -> ParquetTable:
    """Overwrite one source's partitions for the ``pt`` values in ``days``."""
    feed_df = warnings.withColumn("mileage", col("mileage").try_cast("double")).select(
        lit(source).alias("source"),
        "pt",
        *notices.WARNING_COLUMNS,
        severity(col("warn_level")).alias("severity"),
    )
    table = ParquetTable.like(feed_df, path, "pt", "source")
    table.replace_partitions(feed_df, covering=days.withColumn("source", lit(source)))
    return table


def _overwrite_feed_run(
    path: str, source: str, warnings: DataFrame, day: date
) -> ParquetTable:
    pt = lit(as_partition(day))
    partition_df = warnings.sparkSession.range(1).withColumn("pt", pt)
    return _overwrite_feed_partitions(
        path, source, warnings.withColumn("pt", pt), partition_df
    )


def warning_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_days: Sequence[Day] | None = None,
    run_day: Day | None = None,
) -> DataFrame:
    """Load pack, state-of-charge and temperature warnings into one table with a common severity.

    ``warning_feed`` is partitioned by day and source, so reloading a source overwrites its rows for
    that day without affecting other sources. Returns the whole table.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/warning_feed"

    pack_df = compute_new_pack_warnings(spark, data_dir, load_days)
    frames = read_table(spark, data_dir, "frames", load_days)
    _overwrite_feed_partitions(
        path, "pack", pack_df.withColumn("pt", date_to_partition("start_time")), frames
    )

    history, day = read_history(spark, data_dir, "soc_history", run_day)
    _overwrite_feed_run(
        path, "soc", compute_soc_warnings(history, data_dir, day, DriftRules()), day
    )

    history, day = read_history(spark, data_dir, "temp_history", run_day)
    rules = TemperatureRules()
    temperature_df = compute_temp_warnings(
        compute_temp_suspects(history, day, rules), data_dir, day, rules
    )
    return _overwrite_feed_run(path, "temp", temperature_df, day - ONE_DAY).read()
