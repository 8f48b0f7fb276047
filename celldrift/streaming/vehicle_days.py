"""Incremental maintenance of results computed from the frames of a single vehicle-day.

A late frame can change a day's results arbitrarily: it may supersede a stale duplicate, split a
frame pair or merge two sessions. Each micro-batch therefore appends the required frame columns to a
log partitioned by day and VIN bucket, then recomputes only the affected vehicle-days with the batch
operators. There is no streaming state to expire, so no watermark can drop a late frame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from celldrift.operators.joins import lookup_join
from celldrift.operators.slices import VEHICLE_DAY_KEYS
from celldrift.sources.layout import CompactionPolicy, VinBuckets
from celldrift.sources.sinks import ParquetTable, empty_dataframe
from celldrift.streaming.keyed_table import KeyedTable
from celldrift.streaming.runner import StreamOptions, apply_changes

# Every micro-batch adds a file to each log partition it writes to.
_LOG_COMPACTION_POLICY = CompactionPolicy(spare_files=22)


def refresh_affected_days(
    frames: DataFrame,
    refresh_fn: Callable[[DataFrame, DataFrame], None],
    path: str,
    options: StreamOptions,
) -> None:
    """Call ``refresh_fn`` with each micro-batch's vehicle-days and all frames logged for them.

    Like the input, the frames may contain duplicates; replaying a batch only adds more duplicates.
    """
    buckets = VinBuckets.of_table(frames.sparkSession, path, options.vin_buckets)
    frame_log = ParquetTable.like(
        buckets.add(frames), f"{path}.frames", "stat_date", "bucket"
    )
    frame_log.finish_rewrite()

    def process_batch(batch: DataFrame) -> None:
        bucketed = buckets.add(batch)
        affected_days = batch.select(*VEHICLE_DAY_KEYS).distinct()
        frame_log.compact(bucketed, _LOG_COMPACTION_POLICY)
        frame_log.append(bucketed)
        partition_frames = frame_log.read_partitions(bucketed).drop("bucket")
        refresh_fn(
            affected_days,
            lookup_join(
                partition_frames, affected_days, VEHICLE_DAY_KEYS, "left_semi", "rowkey"
            ),
        )

    apply_changes(frames, process_batch, path, options)


def maintain_vehicle_day_table(
    frames: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    key: str,
    path: str,
    options: StreamOptions,
) -> DataFrame:
    """Incrementally materialize ``transform(frames)`` as a table and return its contents.

    The result must have one row per vehicle-day and ``key``. Stale rows of affected vehicle-days
    are deleted.
    """
    empty_result = transform(empty_dataframe(frames.sparkSession, frames.schema))
    table = KeyedTable.like(
        empty_result, path, (*VEHICLE_DAY_KEYS, key), options.vin_buckets
    )

    def recompute_days(affected_days: DataFrame, day_frames: DataFrame) -> None:
        table.replace(transform(day_frames), scope=affected_days)

    refresh_affected_days(frames, recompute_days, path, options)
    return table.read()
