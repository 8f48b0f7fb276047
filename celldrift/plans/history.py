"""Jobs that maintain the daily feature history and export it for analysts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, struct
from pyspark.sql.types import StructType

from celldrift.functions.times import Day
from celldrift.operators import all_cells
from celldrift.operators.dedup import deduplicate_days
from celldrift.operators.joins import lookup_join
from celldrift.operators.temperature import find_worst_probes
from celldrift.plans.daily import new_soc_features, new_temp_features
from celldrift.rules import DriftRules
from celldrift.sources import exports
from celldrift.sources.schemas import TABLE_SCHEMAS
from celldrift.sources.sinks import ParquetTable, empty_dataframe
from celldrift.sources.stages import StageLog
from celldrift.sources.storage import (
    ManagedFolder,
    checkpoint,
    list_day_partitions,
    resolve_output_folder,
)
from celldrift.sources.tables import tables_fingerprint, read_table, with_typed_date

__all__ = [
    "soc_history_merge",
    "temp_history_merge",
    "retain_last_partitions",
    "cell_csv_export",
    "outlier_cells",
    "smoothed_cell_series",
    "linear_trend",
    "max_deviation_probe",
]

HISTORY_PARTITION_COLUMNS = {"soc_history": ("pt", "car_type"), "temp_history": ("pt",)}


def get_history_table(days: DataFrame, folder: str, name: str) -> ParquetTable:
    """Return the ``soc_history`` or ``temp_history`` output table, with the schema of ``days``."""
    return ParquetTable.like(days, f"{folder}/{name}", *HISTORY_PARTITION_COLUMNS[name])


def merge_into_history(
    new_days: DataFrame, data_dir: str, folder: str, name: str
) -> ParquetTable:
    """Seed a history table from the source history and overwrite the partitions in ``new_days``.

    The table is reseeded only if the source has changed. Reseeding preserves computed partitions.
    """
    spark = new_days.sparkSession
    table = get_history_table(new_days, folder, name)
    partition_key = struct(*table.partition_by)
    replaced_partitions = new_days.select(partition_key.alias("replaced")).distinct()
    computed_partitions = ParquetTable.like(
        replaced_partitions, f"{table.path}.computed"
    )
    source_history = read_table(spark, data_dir, name)

    def seed_history() -> None:
        keyed_history = source_history.withColumn("replaced", partition_key)
        seed_days = deduplicate_days(
            lookup_join(
                keyed_history, computed_partitions.read(), "replaced", "left_anti"
            )
        )
        empty_df = empty_dataframe(spark, table.schema)
        table.replace_partitions(
            empty_df.unionByName(seed_days, allowMissingColumns=True)
        )

    StageLog(spark, f"{table.path}.stages").run_once(
        "seed", seed_history, tables_fingerprint(source_history)
    )
    table.replace_partitions(new_days)
    computed_partitions.append_missing(replaced_partitions, ["replaced"])
    return table


def soc_history_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_days: Sequence[Day] | None = None,
) -> DataFrame:
    """Merge newly computed daily features into ``soc_history`` and return the full table.

    Each (day, car type) partition in the new rows is overwritten, so any day can be recomputed
    without creating duplicates.
    """
    new_days = checkpoint(new_soc_features(spark, data_dir, load_days))
    folder = resolve_output_folder(spark, output_dir)
    return merge_into_history(new_days, data_dir, folder, "soc_history").read()


def temp_history_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_days: Sequence[Day] | None = None,
) -> DataFrame:
    """Merge new temperature features into ``temp_history``, overwriting their day partitions.

    If a pack has more probes than the table has probe columns, the rest go in ``more_probes``.
    """
    new_days = checkpoint(
        new_temp_features(spark, data_dir, load_days, all_probes=True)
    )
    folder = resolve_output_folder(spark, output_dir)
    return merge_into_history(new_days, data_dir, folder, "temp_history").read()


def expire_partitions(copy: ManagedFolder, keep: int) -> list[str]:
    """Delete all but the latest ``keep`` day partitions of ``copy`` and return the expired days."""
    days = list_day_partitions(copy.spark, copy.path)
    expired_days = days[: max(len(days) - keep, 0)]
    copy.remove({f"pt={day}" for day in expired_days})
    return expired_days


def retain_last_partitions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, keep: int = 90
) -> DataFrame:
    """Retain the latest day partitions in a copy of the history and return a per-partition report.

    The copy is written to a ``retained_history-*`` folder and the report to ``retention_report``.
    Reruns reuse both and delete nothing. A new copy is made only when the input or ``keep``
    changes, since the job never deletes an earlier run's output. The input is never modified.
    """
    history = read_table(spark, data_dir, "soc_history")
    folder = resolve_output_folder(spark, output_dir)
    report_ddl = "pt string, kept boolean, row_count long, vehicles long"
    report = ParquetTable(
        spark, f"{folder}/retention_report", StructType.fromDDL(report_ddl)
    )

    def apply_retention() -> None:
        copy = ManagedFolder(spark, folder, "retained_history")
        table = ParquetTable.like(history, copy.path, "pt")
        table.replace_partitions(history)
        # Materialize the counts before the expired partitions are deleted.
        partition_stats = checkpoint(
            table.read()
            .groupBy("pt")
            .agg(count("*").alias("row_count"), count_distinct("vin").alias("vehicles"))
        )
        is_retained = ~col("pt").isin(expire_partitions(copy, keep))
        report.replace_partitions(partition_stats.withColumn("kept", is_retained))

    stage_log = StageLog(spark, f"{report.path}.stages")
    stage_log.run_once("retention", apply_retention, tables_fingerprint(history), keep)
    return report.read()


def cell_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the history as CSV, one column per cell, to a new ``soc_features_csv-*`` folder.

    Returns the data read back from the export, with the cell columns combined into ``cell_values``.
    """
    history = read_table(spark, data_dir, "soc_history").drop("pt")
    cell_count = exports.cell_column_count(history, "delta_soc")
    wide_df = exports.with_cell_columns(
        deduplicate_days(history), "delta_soc", cell_count
    )
    folder = ManagedFolder(
        spark, resolve_output_folder(spark, output_dir), "soc_features_csv"
    ).path
    exports.append_csv(wide_df, folder)
    exported_df = exports.read_csv(spark, folder, wide_df.schema)
    return exports.with_cell_array(exported_df, "cell_values", cell_count)


def outlier_cells(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    json_dir: str | None = None,
    limit: float = DriftRules.warn_limit,
) -> DataFrame:
    """Return the series of each vehicle's outlier cells by date and mileage, for plotting.

    Outliers are selected from the JSON Lines files that analysts use, so the plots match those
    files. If ``json_dir`` is not given, the history is first exported to a new
    ``soc_features_json-*`` folder.
    """
    if json_dir is None:
        history = deduplicate_days(read_table(spark, data_dir, "soc_history"))
        json_dir = ManagedFolder(
            spark, resolve_output_folder(spark, output_dir), "soc_features_json"
        ).path
        exports.append_json_lines(history, json_dir)

    daily_features = with_typed_date(
        exports.read_json_lines(spark, json_dir, TABLE_SCHEMAS["soc_history"])
    )
    return all_cells.get_outlier_series(daily_features, limit)


def smoothed_cell_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one history row per cell and day, with the smoothed value and lagged differences."""
    return all_cells.all_cell_points(read_table(spark, data_dir, "soc_history"))


def linear_trend(
    spark: SparkSession, data_dir: str, rules: DriftRules = DriftRules()
) -> DataFrame:
    """Fit a linear trend to every cell, suspect or not, and project when it becomes critical."""
    return all_cells.all_cell_trends(read_table(spark, data_dir, "soc_history"), rules)


def max_deviation_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probe with the largest deviation for each vehicle and day.

    A long ``streak`` indicates a real hot spot.
    """
    return find_worst_probes(read_table(spark, data_dir, "temp_history"))
