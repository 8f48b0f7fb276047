"""Incremental loads and table maintenance, whose cost scales with new data, not total history."""

from __future__ import annotations

import functools
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from celldrift.functions.times import Day, as_date, date_to_partition
from celldrift.operators import trend_sums
from celldrift.operators.dedup import deduplicate_days
from celldrift.operators.joins import of_vehicles
from celldrift.operators.notices import WARNING_COLUMNS
from celldrift.operators.suspects import probe_deviation_array
from celldrift.plans.alarms import compute_new_pack_warnings
from celldrift.plans.chains import get_merged_soc_suspects
from celldrift.plans.daily import new_soc_features, new_temp_features
from celldrift.plans.publishing import diagnose_suspects
from celldrift.plans.weekly import ONE_DAY, compute_temp_suspects, compute_temp_warnings
from celldrift.rules import DriftRules, TemperatureRules
from celldrift.sources.catalog import ensure_database
from celldrift.sources.landing import FILE_COLUMNS, LoadLog, list_files
from celldrift.sources.sinks import read_parquet
from celldrift.sources.storage import checkpoint, resolve_output_folder
from celldrift.sources.tables import (
    SENTINEL_DATE,
    history_before,
    read_files,
    read_table,
    table_folder,
)
from celldrift.stores.live_tables import LiveTable, MaintenancePolicy

__all__ = ["daily_load_run", "weekly_load_run", "cell_trend_update"]

DAILY_JOBS = ("soc", "temp", "alarm")
WEEKLY_JOBS = ("soc", "temp")
RETENTION_DAYS = 90


def _validate_jobs(selected: Sequence[str], known: Sequence[str]) -> None:
    if not selected or set(selected) - set(known):
        raise ValueError(
            f"Choose one or more of the jobs {known}, not {list(selected)}."
        )


def _init_feature_table(
    spark: SparkSession,
    data_dir: str,
    database: str,
    name: str,
    keep_days: int,
    upkeep: MaintenancePolicy,
) -> LiveTable:
    """Return a signal's live table of daily features, backfilled from history on first use."""
    history = read_table(spark, data_dir, f"{name}_history")
    table = LiveTable(history, database, name, keep_days, upkeep)
    table.fill_once(deduplicate_days(history))
    return table


def _union_live_tables(soc: DataFrame, temp: DataFrame, alarm: DataFrame) -> DataFrame:
    """Union the three tables under a common schema."""
    mileage = col("end_mileage")
    tables = (
        soc.withColumns({"mileage": mileage, "deviations": col("delta_soc")}),
        temp.withColumns(
            {"mileage": mileage, "deviations": probe_deviation_array(temp)}
        ),
        alarm,
    )
    tagged_dfs = (
        df.withColumn("target", lit(name)) for name, df in zip(DAILY_JOBS, tables)
    )
    union_df = functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged_dfs
    )
    return union_df.select(
        "target",
        "pt",
        "vin",
        "car_type",
        "fault_details",
        "num",
        "mileage",
        "deviations",
    )


def daily_load_run(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    load_days: Sequence[Day] | None = None,
    daily_jobs: Sequence[str] = DAILY_JOBS,
    keep_days: int = RETENTION_DAYS,
    upkeep: MaintenancePolicy = MaintenancePolicy(),
) -> DataFrame:
    """Load days into the catalog tables ``soc``, ``temp`` and ``alarm``, allowing concurrent reads.

    The feature tables are backfilled from the stored histories and retain their latest
    ``keep_days`` days. New features atomically overwrite their day; in ``soc``, only the car types
    in the new data are overwritten. Alarms are appended without duplicates and never expire; their
    small files are compacted.

    ``daily_jobs`` selects the tables to load; no weekly job runs. If ``database`` is omitted, a new
    one is created. Days can be reloaded and loaded in any order. Returns the union of all three
    tables.
    """
    _validate_jobs(daily_jobs, DAILY_JOBS)
    database = ensure_database(spark, database)

    def load_features(name: str, compute_features, *scope_cols: str) -> DataFrame:
        table = _init_feature_table(spark, data_dir, database, name, keep_days, upkeep)
        if name in daily_jobs:
            table.replace(
                checkpoint(compute_features(spark, data_dir, load_days)), *scope_cols
            )
        return table.read()

    soc = load_features("soc", new_soc_features, "car_type")
    temp = load_features("temp", new_temp_features)
    new_alarms = compute_new_pack_warnings(spark, data_dir, load_days)
    new_alarms = new_alarms.withColumn("pt", date_to_partition("start_time"))
    alarm_table = LiveTable(new_alarms, database, "alarm", upkeep=upkeep)
    if "alarm" in daily_jobs:
        alarm_table.append_missing(checkpoint(new_alarms), ["vin", "fault_details"])
    return _union_live_tables(soc, temp, alarm_table.read())


def weekly_load_run(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    run_day: Day | None = None,
    location_day: Day | None = None,
    weekly_jobs: Sequence[str] = WEEKLY_JOBS,
    keep_days: int = RETENTION_DAYS,
    soc_rules: DriftRules = DriftRules(),
    temp_rules: TemperatureRules = TemperatureRules(),
    upkeep: MaintenancePolicy = MaintenancePolicy(),
) -> DataFrame:
    """Screen the live feature tables and publish suspects and warnings, allowing concurrent reads.

    Uses the days that ``daily_load_run`` retains in ``database`` and reads no frames. A missing
    feature table is backfilled with the latest ``keep_days`` days of its history. ``weekly_jobs``
    selects the signals to screen; each signal's run day defaults to the day after its latest
    features.

    Overwrites the run day's partition of ``soc_suspects``, ``soc_details`` and ``soc_notices``, and
    the previous day's partition of ``temp_suspects`` and ``temp_notices``, even if the result is
    empty. Each table is updated atomically, and a rerun can be rolled back. Returns the run's
    notices, tagged by ``source``.
    """
    _validate_jobs(weekly_jobs, WEEKLY_JOBS)
    database = ensure_database(spark, database)

    def read_features(name: str) -> tuple[DataFrame, date]:
        table = _init_feature_table(spark, data_dir, database, name, keep_days, upkeep)
        latest_day = as_date(max(table.days(), default=SENTINEL_DATE))
        return history_before(table.read(), run_day or latest_day + ONE_DAY)

    def publish(name: str, df: DataFrame, day: date) -> DataFrame:
        return LiveTable(df, database, name, upkeep=upkeep).replace_run(df, day)

    notices = {}
    if "soc" in weekly_jobs:
        history, day = read_features("soc")
        suspects = publish(
            "soc_suspects", get_merged_soc_suspects(history, day, soc_rules), day
        )
        details, warnings = diagnose_suspects(
            suspects, data_dir, day, location_day, soc_rules
        )
        publish("soc_details", details, day)
        notices["soc"] = publish("soc_notices", warnings, day)
    if "temp" in weekly_jobs:
        history, day = read_features("temp")
        prev_day = day - ONE_DAY
        suspects = publish(
            "temp_suspects", compute_temp_suspects(history, day, temp_rules), prev_day
        )
        warnings = compute_temp_warnings(suspects, data_dir, day, temp_rules)
        notices["temp"] = publish("temp_notices", warnings, prev_day)
    aligned_dfs = (
        df.select(lit(source).alias("source"), "pt", *WARNING_COLUMNS).withColumn(
            "mileage", col("mileage").try_cast("double")
        )
        for source, df in notices.items()
    )
    return functools.reduce(DataFrame.union, aligned_dfs)


def cell_trend_update(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: DriftRules = DriftRules(),
) -> DataFrame:
    """Incrementally update every cell's trend from the new files in ``soc_history``.

    Returns the same rows as ``linear_trend`` on the full history, using running sums stored in
    ``cell_trends``. A vehicle with a late-arriving or duplicate day is recomputed from its own
    history. The whole fleet is recomputed if a processed file has been deleted or modified.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/cell_trends"
    log = LoadLog(spark, f"{folder}/loads")
    # Alternate between two folders so that an interrupted run leaves the previous sums intact.
    load_id = log.last()
    current_dir = f"{folder}/turn={load_id % 2}"
    next_dir = f"{folder}/turn={(load_id + 1) % 2}"

    files = checkpoint(list_files(spark, table_folder(spark, data_dir, "soc_history")))
    processed_files = read_parquet(
        spark, FILE_COLUMNS, [f"{current_dir}/files"] if load_id else []
    )
    states = read_parquet(
        spark, trend_sums.STATE_SCHEMA, [f"{current_dir}/sums"] if load_id else []
    )
    if not processed_files.subtract(files).isEmpty():
        processed_files, states = processed_files.limit(0), states.limit(0)
    if new_paths := [file.path for file in files.subtract(processed_files).collect()]:
        daily_df = read_files(spark, data_dir, "soc_history", new_paths)
        late_df = daily_df.join(trend_sums.get_last_state_days(states), "vin").filter(
            "stat_date <= last_day"
        )
        if not (
            recompute_vins := checkpoint(late_df.select("vin").distinct())
        ).isEmpty():
            vehicle_history = of_vehicles(
                read_table(spark, data_dir, "soc_history"), recompute_vins
            )
            daily_df = daily_df.join(recompute_vins, "vin", "left_anti").unionByName(
                vehicle_history
            )
            states = states.join(recompute_vins, "vin", "left_anti")
        trend_sums.advanced_states(states, daily_df).write.parquet(
            f"{next_dir}/sums", "overwrite"
        )
        files.coalesce(1).write.parquet(f"{next_dir}/files", "overwrite")
        log.record(load_id + 1)
        states = read_parquet(spark, trend_sums.STATE_SCHEMA, [f"{next_dir}/sums"])
    return trend_sums.compute_trends_from_states(states, rules)
