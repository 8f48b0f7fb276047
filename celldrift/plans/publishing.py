"""Jobs that publish the SOC warning tables and the catalog tables for downstream consumers."""

from __future__ import annotations

import functools
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from celldrift.functions.times import Day, as_date, as_partition, date_to_partition
from celldrift.operators import notices
from celldrift.operators.register import get_locations_on_day
from celldrift.operators.suspects import with_pt_from_stat_date, with_soc_peak
from celldrift.plans import daily, weekly
from celldrift.plans.alarms import compute_new_pack_warnings
from celldrift.plans.weekly import ONE_DAY
from celldrift.rules import DriftRules, TemperatureRules
from celldrift.sources.catalog import CatalogTable, ensure_database
from celldrift.sources.sinks import publish_run, read_runs
from celldrift.sources.storage import checkpoint, resolve_output_folder
from celldrift.sources.tables import read_history, read_vehicle_info, read_table

__all__ = ["soc_diagnosis_publish", "catalog_publish"]


def diagnose_suspects(
    suspects: DataFrame,
    data_dir: str,
    day: date,
    location_day: Day | None,
    rules: DriftRules,
) -> tuple[DataFrame, DataFrame]:
    """Return the warning details and warnings for a stored partition of suspects.

    The findings are checkpointed so that the diagnosis runs only once for both outputs.
    """
    spark = suspects.sparkSession
    vehicle_info = read_vehicle_info(spark, data_dir)
    findings = checkpoint(
        notices.build_cell_findings(
            with_pt_from_stat_date(suspects), vehicle_info, day, rules
        )
    )
    locations = read_table(spark, data_dir, "vehicle_locations")
    day_locations = get_locations_on_day(
        locations, as_date(location_day or day - ONE_DAY)
    )
    return notices.build_cell_warning_details(
        findings, day_locations
    ), notices.build_cell_warnings(findings)


def soc_diagnosis_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_day: Day | None = None,
    location_day: Day | None = None,
    screen: bool = True,
    rules: DriftRules = DriftRules(),
) -> DataFrame:
    """Diagnose the stored suspects once and write both the detail and warning tables.

    Overwrites the run day's partition of ``soc_suspects``, ``soc_warning_details`` and
    ``soc_warnings``, and returns the stored rows of the last two. With ``screen=False`` the
    suspects are left unchanged, so an engineer can remove a vehicle and rerun the diagnosis.
    """
    folder = resolve_output_folder(spark, output_dir)
    history, day = read_history(spark, data_dir, "soc_history", run_day)
    if screen:
        new_suspects = weekly.compute_soc_suspects(with_soc_peak(history), day, rules)
        suspects = publish_run(new_suspects, f"{folder}/soc_suspects", day)
    else:
        suspects = read_runs(spark, f"{folder}/soc_suspects", [day])
    details, warnings = diagnose_suspects(suspects, data_dir, day, location_day, rules)
    details = publish_run(details, f"{folder}/soc_warning_details", day)
    warnings = publish_run(warnings, f"{folder}/soc_warnings", day)
    combined = details.withColumn("target", lit("details")).unionByName(
        warnings.withColumn("target", lit("warnings")), allowMissingColumns=True
    )
    leading_cols = (
        "target",
        "pt",
        "vin",
        "abnormal_units",
        "level",
        "warn_level",
        "longitude",
        "latitude",
    )
    return combined.select(
        *leading_cols,
        *(name for name in notices.DETAIL_COLUMNS if name not in leading_cols),
    )


def _build_inventory(tables: dict[str, CatalogTable]) -> DataFrame:
    def select_inventory_columns(name: str, df: DataFrame) -> DataFrame:
        car_type_expr = (
            "nullif(car_type, '')" if "car_type" in df.columns else "string(NULL)"
        )
        return df.selectExpr(
            f"'{name}' AS table_name", "pt", f"{car_type_expr} AS car_type", "vin"
        )

    table_dfs = (
        select_inventory_columns(name, table.read()) for name, table in tables.items()
    )
    return (
        functools.reduce(DataFrame.union, table_dfs)
        .groupBy("table_name", "pt", "car_type")
        .agg(count("*").alias("row_count"), count_distinct("vin").alias("vehicles"))
    )


def catalog_publish(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    load_days: Sequence[Day] | None = None,
    run_day: Day | None = None,
    soc_rules: DriftRules = DriftRules(),
    temp_rules: TemperatureRules = TemperatureRules(),
) -> DataFrame:
    """Publish the daily features, alarms, suspects and warnings as tables in a catalog database.

    Each table is named after its job and created if missing. If ``database`` is omitted, a new
    database is created. Feature jobs overwrite the partitions they produce, weekly jobs overwrite
    their run's partition, and alarms are appended only if not already present. Returns row and
    vehicle counts per table, day and car type.
    """
    database = ensure_database(spark, database)
    tables: dict[str, CatalogTable] = {}

    def register_table(
        name: str, df: DataFrame, *extra_partition_cols: str
    ) -> CatalogTable:
        tables[name] = CatalogTable.like(df, database, name, *extra_partition_cols)
        return tables[name]

    def publish_partition(name: str, df: DataFrame, day: date) -> DataFrame:
        register_table(name, df).replace_run(df, day)
        return tables[name].read().filter(col("pt") == as_partition(day))

    features = daily.new_soc_features(spark, data_dir, load_days)
    register_table("soc_feature_daily", features, "car_type").replace_partitions(
        features
    )
    features = daily.new_temp_features(spark, data_dir, load_days)
    register_table("temp_feature_daily", features).replace_partitions(features)
    alarms = compute_new_pack_warnings(spark, data_dir, load_days)
    alarms = alarms.withColumn("pt", date_to_partition("start_time"))
    register_table("pack_voltage_alarm", alarms).append_missing(
        alarms, ["vin", "fault_details"]
    )

    history, day = read_history(spark, data_dir, "soc_history", run_day)
    suspects = weekly.compute_soc_suspects(with_soc_peak(history), day, soc_rules)
    suspects = publish_partition("soc_car_filter", suspects, day)
    details, warnings = diagnose_suspects(suspects, data_dir, day, None, soc_rules)
    publish_partition("soc_warning_details", details, day)
    publish_partition("soc_warnings", warnings, day)

    history, day = read_history(spark, data_dir, "temp_history", run_day)
    previous_day = day - ONE_DAY
    suspects = publish_partition(
        "temp_car_filter",
        weekly.compute_temp_suspects(history, day, temp_rules),
        previous_day,
    )
    publish_partition(
        "temp_warnings",
        weekly.compute_temp_warnings(suspects, data_dir, day, temp_rules),
        previous_day,
    )
    return _build_inventory(tables)
