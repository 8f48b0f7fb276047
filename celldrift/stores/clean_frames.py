"""Deduplicated frames for the resistance jobs, updated incrementally as record files arrive.

A sleeping controller's reading can be resent for weeks, and the earliest frame containing it may
arrive last. A narrow index table without cell data therefore tracks every occurrence of a reading,
including stale repeats. Each load decodes only new files and looks up their readings in the index,
so the result matches a full load regardless of how records are batched or ordered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import StructType

from celldrift.operators.dedup import keep_first_per_key
from celldrift.operators.joins import lookup_join
from celldrift.operators.resistance import select_plausible_readings
from celldrift.operators.slices import VEHICLE_DAY_KEYS
from celldrift.sources.landing import FILE_COLUMNS, LoadLog, list_files
from celldrift.sources.layout import VIN_BUCKETS, CompactionPolicy, VinBuckets
from celldrift.sources.records import decode_frames
from celldrift.sources.schemas import TABLE_SCHEMAS
from celldrift.sources.sinks import ParquetTable, read_parquet
from celldrift.sources.storage import checkpoint

_READING_KEY = ("vin", "reading")
_OCCURRENCE_COLUMNS = (*_READING_KEY, "bucket", "rowkey", "stat_date")

_LOCATOR_COLUMNS = "vin string, stat_date date, bucket int, rowkey string"
_VALUE_COLUMNS = (
    "epoch_s long, total_current double, mileage double, vol_units array<double>"
)
_READING_COLUMN = "reading struct<col1: long, col2: long>"


def resolve_duplicate_readings(occurrences_df: DataFrame, load_id: int) -> DataFrame:
    """Return the ``first`` frame and duplicate count of each reading with a new frame in this load.

    ``former`` is the frame that was first before this load, or null if the reading is new.
    """
    frame_ref = struct("rowkey", "stat_date")
    return (
        occurrences_df.groupBy(*_OCCURRENCE_COLUMNS)
        .agg(F.min("load").alias("load"))
        .groupBy(*_READING_KEY, "bucket")
        .agg(
            F.min(frame_ref).alias("first"),
            F.min(when(col("load") < load_id, frame_ref)).alias("former"),
            (count("*") - 1).alias("repeats"),
            F.max("load").alias("load"),
        )
        .filter(col("load") == load_id)
        .withColumn("stays", expr("first.rowkey <=> former.rowkey"))
    )


class CleanFrames:
    """The ``frames`` table at ``path``, partitioned by day and VIN bucket, and its state tables.

    Records with the same rowkey must be exact duplicates. Moving source files after they are loaded
    does not remove their frames. Only one writer is supported at a time, and an interrupted load is
    completed by the next one. Partitions that accumulate small files are compacted per ``sizing``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        vin_buckets: int = VIN_BUCKETS,
        sizing: CompactionPolicy = CompactionPolicy(),
    ) -> None:
        def make_table(
            suffix: str, ddl: str, *partition_by: str, **options: bool
        ) -> ParquetTable:
            schema = StructType.fromDDL(ddl)
            return ParquetTable(spark, path + suffix, schema, partition_by, **options)

        self.spark, self.sizing = spark, sizing
        self.buckets = VinBuckets.of_table(spark, path, vin_buckets)
        self.log = LoadLog(spark, f"{path}.loads")
        frame_ddl = f"{_LOCATOR_COLUMNS}, {_VALUE_COLUMNS}"
        self.frames = make_table(
            "", f"{frame_ddl}, dropped long", "stat_date", "bucket"
        )
        self._delivery = make_table(".delivery", f"{frame_ddl}, {_READING_COLUMN}")
        self._index = make_table(
            ".readings", f"{_LOCATOR_COLUMNS}, {_READING_COLUMN}, load int", "bucket"
        )
        self._files = make_table(
            ".files", f"{FILE_COLUMNS}, load int", "load", rebalance=False
        )
        changes_ddl = "vin string, stat_date date, gained long, lost long, load int"
        self._changes = make_table(".changes", changes_ddl, "load", rebalance=False)

    def loaded_files(self) -> DataFrame:
        """Return every loaded file with its ``load`` ID."""
        return self._files.read().filter(col("load") <= self.log.last())

    def changed_days(self) -> DataFrame:
        """Return the number of frames added and removed per ``load`` and vehicle-day."""
        return self._changes.read().filter(col("load") <= self.log.last())

    def of_days(self, days: DataFrame) -> DataFrame:
        """Return the frames for the given vehicle-days, reading only their partitions."""
        pruned_df = self.frames.read_partitions(self.buckets.add(days))
        return lookup_join(
            pruned_df,
            days.select(*VEHICLE_DAY_KEYS),
            VEHICLE_DAY_KEYS,
            "left_semi",
            "rowkey",
        )

    def load(self, landing_dir: str) -> None:
        """Ingest the Parquet record files under ``landing_dir`` that have not been loaded yet."""
        if (load_id := self.log.last("decoded")) > self.log.last():
            self._merge(load_id)
        loaded_files_df = self.loaded_files().drop("load")
        new_files = (
            list_files(self.spark, landing_dir).subtract(loaded_files_df).toArrow()
        )
        if not new_files:
            return
        load_id += 1
        paths = new_files["path"].to_pylist()
        records_df = read_parquet(self.spark, TABLE_SCHEMAS["frame_records"], paths)
        decoded_df = select_plausible_readings(decode_frames(records_df))
        self._delivery.replace_partitions(self.buckets.add(decoded_df))
        manifest_df = self.spark.createDataFrame(new_files).coalesce(1)
        self._files.replace_partitions(manifest_df.withColumn("load", lit(load_id)))
        self.log.record(load_id, "decoded")
        self._merge(load_id)

    def _merge(self, load_id: int) -> None:
        """Merge the decoded batch. Each step sets rows to their final state, so retries are safe."""
        self.frames.finish_rewrite()
        self._index.finish_rewrite()
        batch_df = self._delivery.read()
        occurrences_df = batch_df.select(
            *_OCCURRENCE_COLUMNS, lit(load_id).alias("load")
        )
        buckets_df = checkpoint(batch_df.select("bucket").distinct())
        index_df = self._index.read_partitions(buckets_df)
        readings_df = batch_df.select(*_READING_KEY).distinct()
        prior_occurrences_df = lookup_join(
            index_df, readings_df, _READING_KEY, "left_semi"
        )
        resolved_df = checkpoint(
            resolve_duplicate_readings(
                occurrences_df.unionByName(prior_occurrences_df), load_id
            )
        )

        self._revise_stored(resolved_df.filter(isnotnull("former")))
        first_frames_df = resolved_df.filter("NOT stays").select(
            *_READING_KEY, "first.rowkey", "repeats"
        )
        frame_keys = [*_READING_KEY, "rowkey"]
        inserts_df = keep_first_per_key(
            lookup_join(batch_df, first_frames_df, frame_keys), frame_keys, "rowkey"
        )
        self.frames.append_missing(
            inserts_df.withColumnRenamed("repeats", "dropped"), ["rowkey"]
        )
        self._report_changes(resolved_df.filter("NOT stays"))
        self._index.append(occurrences_df)
        self._index.compact(buckets_df, self.sizing)
        self.frames.compact(
            resolved_df.select("first.stat_date", "bucket"), self.sizing
        )
        self.log.record(load_id)

    def _revise_stored(self, resolved_df: DataFrame) -> None:
        """Update stored frames' duplicate counts and delete those superseded by an earlier frame."""
        if resolved_df.isEmpty():
            return
        updates_df = resolved_df.select("former.*", "bucket", "stays", "repeats")
        existing_df = self.frames.read_partitions(updates_df)
        joined_df = lookup_join(
            existing_df,
            updates_df.select("rowkey", "stays", "repeats"),
            "rowkey",
            "left",
        )
        updated_df = joined_df.withColumn("dropped", coalesce("repeats", "dropped"))
        self.frames.rewrite(updated_df.filter("stays IS NOT FALSE"), updates_df)

    def _report_changes(self, resolved_df: DataFrame) -> None:
        exploded_dates = posexplode(array("first.stat_date", "former.stat_date"))
        changes_df = resolved_df.select(
            "load", "vin", exploded_dates.alias("side", "stat_date")
        ).dropna()
        count_exprs = map(
            expr, ["count_if(side = 0) AS gained", "count_if(side = 1) AS lost"]
        )
        self._changes.replace_partitions(
            changes_df.groupBy("load", *VEHICLE_DAY_KEYS).agg(*count_exprs)
        )
