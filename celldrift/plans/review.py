"""Jobs for reviewing the screening results: suspect vehicle timelines and threshold tuning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from celldrift.functions.times import Day, as_partition
from celldrift.operators import limits, suspects
from celldrift.operators.joins import of_vehicles, create_vin_df
from celldrift.operators.timelines import build_vehicle_timelines
from celldrift.plans.reports import cross_signal_suspects
from celldrift.rules import SuspectRule
from celldrift.sources import exports
from celldrift.sources.catalog import ensure_database
from celldrift.sources.storage import ManagedFolder, checkpoint, resolve_output_folder
from celldrift.sources.tables import (
    CATALOG_PREFIX,
    is_real_day,
    read_history,
    read_table,
)
from celldrift.stores.vehicle_tables import BUCKETS, sync_bucketed_table

__all__ = ["suspect_case_files", "screen_limit_tuning"]

CASE_TABLES = ("soc_history", "temp_history", "vehicle_info")


def suspect_case_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    vins: Sequence[str] | None = None,
    database: str | None = None,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Export a timeline of each suspect's worst cell, worst probe and pack as JSON Lines.

    ``vins`` defaults to the vehicles from ``cross_signal_suspects``. They are looked up in copies
    of the history and vehicle info tables bucketed by vin, stored in ``database`` or, if omitted,
    in a new database. A copy is rebuilt only when its source has changed. The files are written to
    a new ``case_files-*`` folder, then read back and returned. ``still_fitted`` indicates whether
    that day's pack is still installed in the vehicle.
    """
    database = ensure_database(spark, database)
    latest_days = {
        name: sync_bucketed_table(spark, data_dir, name, database, buckets)
        for name in CASE_TABLES
    }
    selected_vehicles = (
        cross_signal_suspects(spark, data_dir)
        if vins is None
        else create_vin_df(spark, vins)
    )
    vehicles = checkpoint(selected_vehicles.select("vin"))
    tables = (
        read_table(spark, CATALOG_PREFIX + database, name) for name in CASE_TABLES
    )
    filtered_tables = (of_vehicles(table, vehicles) for table in tables)
    timelines = build_vehicle_timelines(
        vehicles, *filtered_tables, as_partition(latest_days["vehicle_info"])
    )
    folder = ManagedFolder(
        spark, resolve_output_folder(spark, output_dir), "case_files"
    ).path
    exports.append_json_lines(
        timelines.sortWithinPartitions("vin", "stat_date"), folder
    )
    return exports.read_json_lines(spark, folder, timelines.schema)


def screen_limit_tuning(
    spark: SparkSession,
    data_dir: str,
    run_day: Day | None = None,
    look_back_days: int = SuspectRule.look_back_days,
    highest_limit: int = 30,
) -> DataFrame:
    """Evaluate all integer SOC screening thresholds against later inspection results.

    A rule flags vehicles with at least ``min_days`` days reaching ``day_limit`` or any day reaching
    ``peak_limit``. It is ``efficient`` (Pareto-optimal) if no other rule confirms more faults with
    no more suspects, or as many faults with fewer suspects. A vehicle is labelled faulty if any
    inspection on or after the run day found a fault.
    """
    history, run_date = read_history(spark, data_dir, "soc_history", run_day)
    recent_history = suspects.filter_lookback_window(
        history, run_date, SuspectRule(look_back_days)
    )
    inspections = read_table(spark, data_dir, "inspections").filter(
        col("inspected_on") >= str(run_date)
    )
    labels = inspections.groupBy("vin").agg(F.max("fault_found").alias("label"))
    peaks = suspects.get_daily_peaks(suspects.with_soc_peak(recent_history))
    outcomes = limits.evaluate_screening_rules(
        peaks, labels, look_back_days, highest_limit
    )
    return limits.with_pareto_flag(
        outcomes if is_real_day(run_date) else outcomes.limit(0)
    )
