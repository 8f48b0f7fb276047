"""Catalog copies of input tables, optimized for access by vehicle rather than by day.

Each copy is bucketed and sorted by VIN, so joins and aggregations on VIN need no shuffle. A VIN
filter first prunes buckets, then skips small row groups using their statistics and Bloom filters.
The copies keep the input's table names and columns, so every job can read them as
``catalog:<database>``.

A manifest table, ``<name>_files``, lists the source files of each copy. An append-only input, such
as a history that grows daily, can therefore be synced by reading only its new files.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from celldrift.sources import metastore
from celldrift.sources.landing import FILE_COLUMNS, list_files, listing_fingerprint
from celldrift.sources.schemas import TABLE_SCHEMAS
from celldrift.sources.storage import checkpoint
from celldrift.sources.tables import latest_day, read_files, read_table, table_folder

BUCKETS = 16
ROW_GROUP_BYTES = 4 * 2**20

# Each append adds a file to every bucket, so every lookup has one more row group to check.
APPENDS_PER_COPY = 30

_SOURCE = "celldrift.source"
_APPENDS = "celldrift.appends"

# Parquet omits the Bloom filter for dictionary-encoded columns, and falls back from dictionary
# encoding only at high cardinality. The filter is sized for far more VINs than a row group holds,
# so the group can still be skipped when a query probes it with thousands of VINs.
_VIN_BLOOM_FILTER_OPTIONS = {
    "parquet.enable.dictionary#vin": "false",
    "parquet.bloom.filter.enabled#vin": "true",
    "parquet.bloom.filter.expected.ndv#vin": "10000",
}


def _find_new_paths(source_files: DataFrame, synced_files: DataFrame) -> list[str]:
    """Return the paths not yet synced, or an empty list if a synced file changed or was deleted."""
    if not synced_files.subtract(source_files).isEmpty():
        return []
    return [file.path for file in source_files.subtract(synced_files).collect()]


def _insert(rows: DataFrame, table: str, buckets: int, overwrite: bool) -> None:
    """Insert rows, matching columns by name since a partitioned input orders them differently."""
    aligned_df = rows.select(rows.sparkSession.read.table(table).columns)
    # Bucketing and shuffling use the same hash, so each task writes one bucket as a single file.
    aligned_df.repartition(buckets, "vin").write.insertInto(table, overwrite)


def sync_bucketed_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    database: str,
    buckets: int = BUCKETS,
    row_group_bytes: int = ROW_GROUP_BYTES,
    appends_per_copy: int = APPENDS_PER_COPY,
) -> date:
    """Sync an input table to its bucketed copy in ``database``.

    New files are appended. A full refresh, which leaves one file per bucket, runs if a synced file
    changed or was deleted, if the last run was interrupted, or after ``appends_per_copy`` appends.

    Returns the table's latest day, which is stored as a table property since there are no
    partitions to derive it from. The first sync fixes the layout. Tables with the same number of
    ``buckets`` join without a shuffle.
    """
    table = metastore.quote_table_name(database, name)
    options = _VIN_BLOOM_FILTER_OPTIONS | {"parquet.block.size": row_group_bytes}
    ddl = f"""
        ({TABLE_SCHEMAS[name]}) USING parquet
        OPTIONS ({", ".join(f"'{key}' = '{value}'" for key, value in options.items())})
        CLUSTERED BY (vin) SORTED BY (vin, pt) INTO {buckets} BUCKETS"""
    synced_fingerprint, _, synced_day = metastore.ensure_managed_table(
        spark, table, ddl, _SOURCE
    ).partition(" ")
    source_dir = table_folder(spark, data_dir, name)
    fingerprint = (
        synced_fingerprint
        if source_dir == metastore.get_location(spark, table)
        else listing_fingerprint(spark, source_dir)
    )
    if fingerprint == synced_fingerprint:
        return date.fromisoformat(synced_day)

    manifest = metastore.quote_table_name(database, f"{name}_files")
    prev_appends = metastore.ensure_managed_table(
        spark, manifest, f"({FILE_COLUMNS}) USING parquet", _APPENDS
    )
    source_files = checkpoint(list_files(spark, source_dir))
    can_append = (
        synced_fingerprint and prev_appends and int(prev_appends) < appends_per_copy
    )
    metastore.set_property(spark, table, _SOURCE, "")
    if can_append and (
        new_paths := _find_new_paths(source_files, spark.read.table(manifest))
    ):
        new_df = read_files(spark, data_dir, name, new_paths)
        _insert(new_df, table, buckets, overwrite=False)
        max_day = max(date.fromisoformat(synced_day), latest_day(new_df))
        append_count = int(prev_appends) + 1
    else:
        _insert(read_table(spark, data_dir, name), table, buckets, overwrite=True)
        max_day = latest_day(spark.read.table(table))
        append_count = 0
    source_files.coalesce(1).write.insertInto(manifest, overwrite=True)
    metastore.set_property(spark, manifest, _APPENDS, str(append_count))
    metastore.set_property(spark, table, _SOURCE, f"{fingerprint} {max_day}")
    return max_day
