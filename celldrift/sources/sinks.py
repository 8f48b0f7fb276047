"""Partitioned Parquet tables with writes that are safe to retry after an interruption."""

from __future__ import annotations

import secrets
from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from urllib.parse import quote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    url_decode,
    url_encode,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from celldrift.functions.times import Day, as_partition
from celldrift.session import default_setting
from celldrift.sources import storage
from celldrift.sources.layout import CompactionPolicy
from celldrift.sources.tables import is_real_day, filter_load_days

# Spark writes empty strings and nulls to the same partition directory, and not every file system
# preserves non-ASCII names. This partition column is URL-encoded, with a marker for empty strings.
_FREE_TEXT_PARTITION = "car_type"
_EMPTY_STRING_MARKER = "~"

_STAGED, _PUBLISHED = "staged", "published"


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def read_parquet(
    spark: SparkSession,
    schema: StructType | str,
    paths: Sequence[str],
    **options: str | bool,
) -> DataFrame:
    """Read zero or more Parquet files or directories. Paths are literal, not glob patterns."""
    if not paths:
        return empty_dataframe(spark, schema)
    reader = spark.read.format("parquet").schema(schema).options(**options)
    return storage.load_paths(spark, reader, paths)


def use_small_tasks(spark: SparkSession) -> AbstractContextManager:
    """Parallelize even small writes across all cores, since opening files dominates their cost."""
    return default_setting(
        spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k"
    )


def isolated_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer with its own attempt directory, so it never commits a killed job's files."""
    return rows.write.option(
        "mapreduce.job.application.attempt.id", secrets.randbits(31)
    )


def _select_if_needed(rows: DataFrame, names: list[str]) -> DataFrame:
    """Select the columns in order, skipping the per-column JVM calls if they already match."""
    return rows if rows.columns == names else rows.select(*names)


def _partition_dir_name(column: str, value: object) -> str:
    """Return Spark's partition directory name for a number, date or URL-encoded string."""
    if value is None:
        return f"{column}=__HIVE_DEFAULT_PARTITION__"
    return f"{column}={quote(str(value), safe='+')}"


@dataclass(frozen=True)
class ParquetTable:
    """A plain Parquet directory that any Spark reader can use. Supports one writer at a time.

    With ``rebalance``, writes coalesce each small partition into one file and split large ones
    across tasks. Disable it to avoid the shuffle when all rows belong to the same partition.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    rebalance: bool = True

    @classmethod
    def like(
        cls, rows: DataFrame, path: str, *partition_by: str, rebalance: bool = True
    ) -> ParquetTable:
        """Return a table at ``path`` with the same schema as ``rows``."""
        return cls(rows.sparkSession, path, rows.schema, partition_by, rebalance)

    def exists(self) -> bool:
        """Return whether the table path exists."""
        return storage.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read all rows with columns in schema order. Empty before the first write."""
        return self._read([self.path] if self.exists() else [])

    def read_partitions(self, covering: DataFrame) -> DataFrame:
        """Read the partitions referenced by ``covering`` without listing any others."""
        return self._read(self._stored_folders(covering))

    def replace_partitions(
        self, rows: DataFrame, covering: DataFrame | None = None
    ) -> None:
        """Overwrite the partitions present in ``rows``, leaving the others unchanged.

        ``covering`` holds the partition values that ``rows`` was computed for. Any of those
        partitions that receive no rows are truncated, so a rerun leaves no stale data.
        """
        partition_dirs = [] if covering is None else self._stored_folders(covering)
        previous_files = {
            directory: storage.list_children(self.spark, directory)
            for directory in partition_dirs
        }
        # Dynamic overwrite moves partitions into place one by one, so use append for a new table.
        self._write(rows, "overwrite" if self.exists() else "append")
        for directory, files in previous_files.items():
            if storage.list_children(self.spark, directory) == files:
                self._read([]).drop(*self.partition_by).write.parquet(
                    directory, mode="overwrite"
                )

    def append(self, rows: DataFrame) -> None:
        """Append rows without rewriting existing files."""
        self._write(rows, "append")

    def append_missing(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Append only the rows whose keys are not already stored."""
        partition_dirs = self._stored_folders(rows)
        if partition_dirs:
            rows = rows.join(self._read(partition_dirs), list(keys), "left_anti")
        self.append(rows)

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], superseded: DataFrame | None = None
    ) -> None:
        """Delete existing rows whose keys are in ``superseded``, then insert ``rows``.

        ``superseded`` defaults to ``rows``. It must contain the partition columns and every key
        in ``rows``. Only the partitions it references are rewritten.
        """
        superseded = rows if superseded is None else superseded
        self.finish_rewrite()
        partition_dirs = self._stored_folders(superseded)
        merged_df = (
            self._read(partition_dirs)
            .join(superseded, list(keys), "left_anti")
            .unionByName(rows)
        )
        if partition_dirs:
            self.rewrite(merged_df, superseded)
        else:
            self.append(merged_df)

    def compact(self, covering: DataFrame, sizing: CompactionPolicy) -> None:
        """Compact the partitions referenced by ``covering`` that have too many small files."""
        target_counts = {
            d: sizing.merged_count(self.spark, d)
            for d in self._stored_folders(covering)
        }
        if to_compact := {
            directory: count for directory, count in target_counts.items() if count
        }:
            range_keys = *self.partition_by, xxhash64(*self.schema.names)
            compacted_df = self._read(list(to_compact)).repartitionByRange(
                sum(to_compact.values()), *range_keys
            )
            replace(self, rebalance=False).rewrite(compacted_df)

    def rewrite(self, rows: DataFrame, covering: DataFrame | None = None) -> None:
        """Like :meth:`replace_partitions`, for rows derived from the partitions being replaced.

        The rows are written to a staging directory first, so an interrupted write loses no data.
        """
        rows.write.parquet(self._staging_folder, mode="overwrite")
        storage.write_note(self.spark, self._staging_note, _STAGED)
        self._publish_staged(covering)

    def finish_rewrite(self) -> None:
        """Publish any staged data left by an interrupted rewrite."""
        if storage.read_marker(self.spark, self._staging_note) == _STAGED:
            self._publish_staged()

    @property
    def _staging_folder(self) -> str:
        return f"{self.path}.staging/rows"

    @property
    def _staging_note(self) -> str:
        return f"{self.path}.staging/state"

    def _publish_staged(self, covering: DataFrame | None = None) -> None:
        staged_df = self.spark.read.schema(self.schema).parquet(self._staging_folder)
        self.replace_partitions(staged_df, covering)
        storage.write_note(self.spark, self._staging_note, _PUBLISHED)

    def _stored_folders(self, rows: DataFrame) -> list[str]:
        """Return the existing partition directories referenced by ``rows``."""
        if not self.exists():
            return []
        if not self.partition_by:
            return [self.path]
        partitions = self._encoded(rows).select(*self.partition_by).distinct().collect()
        partition_dirs = (
            "/".join([self.path, *map(_partition_dir_name, self.partition_by, values)])
            for values in partitions
        )
        return [
            directory
            for directory in partition_dirs
            if storage.exists(self.spark, directory)
        ]

    def _read(self, partition_dirs: list[str]) -> DataFrame:
        df = read_parquet(self.spark, self.schema, partition_dirs, basePath=self.path)
        if _FREE_TEXT_PARTITION in self.partition_by:
            decoded_col = url_decode(
                F.replace(_FREE_TEXT_PARTITION, lit(_EMPTY_STRING_MARKER))
            )
            df = df.withColumn(_FREE_TEXT_PARTITION, decoded_col)
        return _select_if_needed(df, self.schema.names)

    def _encoded(self, rows: DataFrame) -> DataFrame:
        if _FREE_TEXT_PARTITION not in self.partition_by:
            return rows
        raw_col = col(_FREE_TEXT_PARTITION)
        encoded_col = when(raw_col == "", _EMPTY_STRING_MARKER).otherwise(
            url_encode(raw_col)
        )
        return rows.withColumn(_FREE_TEXT_PARTITION, encoded_col)

    def _write(self, rows: DataFrame, mode: str) -> None:
        if rows.sparkSession is not self.spark:
            # Rebalancing needs adaptive query execution, which a streaming query's session disables.
            rows = empty_dataframe(self.spark, rows.schema).union(rows)
        rows = self._encoded(_select_if_needed(rows, self.schema.names))
        if self.partition_by and self.rebalance:
            rows = rows.hint("rebalance", *self.partition_by)
        writer = isolated_writer(rows).option("partitionOverwriteMode", "dynamic")
        with use_small_tasks(self.spark):
            writer.parquet(self.path, mode=mode, partitionBy=list(self.partition_by))


def publish_days(
    rows: DataFrame, path: str, source: DataFrame, load_days: Sequence[Day] | None
) -> DataFrame:
    """Overwrite the ``pt`` partitions present in ``source`` with the rows derived from it.

    Returns the ``load_days`` partitions, read back from storage.
    """
    is_multi_day = load_days is None or len(load_days) > 1
    table = ParquetTable.like(rows, path, "pt", rebalance=is_multi_day)
    table.replace_partitions(rows, covering=source)
    return filter_load_days(table.read(), load_days)


def _build_partition_df(spark: SparkSession, days: Sequence[Day]) -> DataFrame:
    """Return a DataFrame with one ``pt`` row per day."""
    pt_values = lit([as_partition(day) for day in days]).cast("array<string>")
    return spark.range(1, numPartitions=1).select(explode(pt_values).alias("pt"))


def publish_runs(rows: DataFrame, path: str, days: Sequence[Day]) -> DataFrame:
    """Overwrite the ``pt`` partitions for ``days`` with ``rows`` and read them back.

    A run with no output writes an empty partition, to distinguish it from a run that never
    happened. A run on empty input has only a sentinel date and writes nothing.
    """
    spark = rows.sparkSession
    rows = _select_if_needed(rows, [*rows.drop("pt").columns, "pt"])
    if not (days := list(filter(is_real_day, days))):
        return empty_dataframe(spark, rows.schema)
    table = ParquetTable.like(rows, path, "pt", rebalance=len(days) > 1)
    table.replace_partitions(rows, _build_partition_df(spark, days))
    if missing_partitions := {*map(as_partition, days)} - {
        *storage.list_day_partitions(spark, path)
    }:
        first_dir, *other_dirs = (f"{path}/pt={pt}" for pt in missing_partitions)
        empty_dataframe(spark, rows.schema).drop("pt").write.parquet(first_dir)
        for directory in other_dirs:
            storage.copy_folder(spark, first_dir, directory)
    return read_runs(spark, path, days, rows.drop("pt").schema)


def publish_run(rows: DataFrame, path: str, day: Day) -> DataFrame:
    """Add the ``pt`` column for a single day and write the rows with :func:`publish_runs`."""
    return publish_runs(rows.withColumn("pt", lit(as_partition(day))), path, [day])


def read_runs(
    spark: SparkSession,
    path: str,
    days: Sequence[Day],
    schema: StructType | None = None,
) -> DataFrame:
    """Read partitions written by :func:`publish_runs`. Fails if any of them is missing."""
    partition_dirs = [f"{path}/pt={as_partition(day)}" for day in days]
    fields = (schema or spark.read.parquet(partition_dirs[0]).schema).fields
    reader = spark.read.schema(StructType([*fields]).add("pt", "string"))
    return reader.option("basePath", path).parquet(*partition_dirs)
