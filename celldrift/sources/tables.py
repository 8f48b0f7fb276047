"""Readers for the input tables.

Each table is stored at ``<data_dir>/<name>.parquet``, as a file or a directory with any layout. A
``data_dir`` of the form ``catalog:<database>`` refers to a database in the session catalog instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, to_date
from pyspark.sql.types import StructType

from celldrift.functions.times import Day, as_date, as_partition
from celldrift.sources import metastore
from celldrift.sources.landing import listing_fingerprint
from celldrift.sources.schemas import TABLE_SCHEMAS
from celldrift.sources.storage import list_day_partitions, is_file, load_paths

CATALOG_PREFIX = "catalog:"

# Placeholder for the latest date of an empty table. No output is published for it.
SENTINEL_DATE = date(1900, 7, 1)


def is_real_day(day: Day) -> bool:
    """Return False for ``SENTINEL_DATE`` and run dates derived from it."""
    return as_date(day).year != SENTINEL_DATE.year


def catalog_name(data_dir: str, name: str) -> str | None:
    """Return the qualified table name, or None if ``data_dir`` is not a catalog database."""
    if not str(data_dir).startswith(CATALOG_PREFIX):
        return None
    return metastore.quote_table_name(data_dir.removeprefix(CATALOG_PREFIX), name)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def table_folder(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the storage location of a path-based or catalog Parquet table."""
    table = catalog_name(data_dir, name)
    return metastore.get_location(spark, table) if table else table_path(data_dir, name)


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    load_days: Sequence[Day] | None = None,
) -> DataFrame:
    """Read a table, optionally only its ``load_days`` partitions. Casts ``stat_date`` to a date."""
    if table := catalog_name(data_dir, name):
        df = spark.read.table(table).to(StructType.fromDDL(TABLE_SCHEMAS[name]))
    else:
        df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))
    return with_typed_date(filter_load_days(df, load_days))


def read_files(
    spark: SparkSession, data_dir: str, name: str, paths: Sequence[str]
) -> DataFrame:
    """Read specific files of a table, including the partition columns from their paths."""
    base_path = table_folder(spark, data_dir, name)
    reader = spark.read.format("parquet").schema(TABLE_SCHEMAS[name])
    if not is_file(spark, base_path):
        reader = reader.option("basePath", base_path)
    return with_typed_date(load_paths(spark, reader, paths))


def filter_load_days(df: DataFrame, load_days: Sequence[Day] | None) -> DataFrame:
    """Keep the rows whose ``pt`` is in ``load_days``, or all rows if it is None."""
    if load_days is None:
        return df
    return df.filter(col("pt").isin([as_partition(day) for day in load_days]))


def with_typed_date(df: DataFrame) -> DataFrame:
    """Cast the ``stat_date`` column, if present, from string to date."""
    if "stat_date" not in df.columns:
        return df
    return df.withColumn("stat_date", to_date("stat_date"))


def tables_fingerprint(
    *tables: DataFrame, load_days: Sequence[Day] | None = None
) -> str:
    """Return a fingerprint that changes when an input file is added, removed or rewritten.

    No files are opened. If ``load_days`` is given, partitions for other days are ignored.
    """
    files = [unquote(uri) for df in tables for uri in df.inputFiles()]
    if load_days is not None:
        pt_values = {"", *map(as_partition, load_days)}
        files = [
            file
            for file in files
            if file.partition("/pt=")[2].partition("/")[0] in pt_values
        ]
    return listing_fingerprint(tables[0].sparkSession, *files)


def latest_day(df: DataFrame) -> date:
    """Return the latest ``pt`` as a date, or ``SENTINEL_DATE`` if the DataFrame is empty."""
    latest_row = df.select("pt").orderBy(desc("pt")).first()
    return as_date(latest_row.pt) if latest_row else SENTINEL_DATE


def _latest_partition_day(spark: SparkSession, data_dir: str, name: str) -> date | None:
    """Return the date of the latest non-empty ``pt`` partition, if any. Older ones are not read."""
    if table := catalog_name(data_dir, name):
        pt_values = {
            spec["pt"]
            for spec in metastore.list_partitions(spark, table)
            if "pt" in spec
        }
    else:
        pt_values = list_day_partitions(spark, table_path(data_dir, name))
    for pt in sorted(pt_values, reverse=True):
        if not read_table(spark, data_dir, name, [pt]).isEmpty():
            return as_date(pt)
    return None


def latest_load_day(spark: SparkSession, data_dir: str, name: str) -> date:
    """Return a table's :func:`latest_day`, using its partition listing when available."""
    return _latest_partition_day(spark, data_dir, name) or latest_day(
        read_table(spark, data_dir, name)
    )


def read_vehicle_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest ``vehicle_info`` snapshot partition, or the whole table if unpartitioned."""
    day = _latest_partition_day(spark, data_dir, "vehicle_info")
    return read_table(spark, data_dir, "vehicle_info", day and [day])


def history_before(
    history_df: DataFrame, run_day: Day | None
) -> tuple[DataFrame, date]:
    """Return the rows before a weekly run's date, and that date (default: latest ``pt`` + 1 day)."""
    day = as_date(run_day) if run_day else latest_day(history_df) + timedelta(days=1)
    return history_df.filter(col("pt") < as_partition(day)), day


def read_history(
    spark: SparkSession, data_dir: str, name: str, run_day: Day | None = None
) -> tuple[DataFrame, date]:
    """Read a history table and apply :func:`history_before`."""
    run_day = run_day or latest_load_day(spark, data_dir, name) + timedelta(days=1)
    return history_before(read_table(spark, data_dir, name), run_day)
