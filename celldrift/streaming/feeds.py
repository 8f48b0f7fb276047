"""Streaming jobs that decode frames from JSON records and deduplicate stale readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit, when

from celldrift.operators.dedup import keep_first_per_key, with_reading_hash
from celldrift.operators.frames import filter_on_time_frames, with_event_time
from celldrift.operators.joins import lookup_join
from celldrift.session import cached
from celldrift.sources.records import decode_frames
from celldrift.sources.sinks import ParquetTable
from celldrift.sources.storage import resolve_output_folder
from celldrift.streaming.runner import (
    StreamOptions,
    apply_changes,
    read_stream,
    run_stream,
)

__all__ = ["stream_record_ingest", "stream_dedup_sleeping"]

ACCEPTED = "accepted"

FRESH_FRAME_COLUMNS = (
    "vin",
    "pt",
    "bir",
    "total_current",
    "vol_units",
    "motor_voltage",
    "mileage",
    "rowkey",
)


def _with_batch_id(batch_df: DataFrame, batch_id: int) -> DataFrame:
    """Add ``batch_id``. Partitioning by it lets a replayed batch overwrite its earlier output."""
    return batch_df.withColumn("batch_id", lit(batch_id).cast("bigint"))


def stream_record_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Decode incoming records into ``ingested_frames``, partitioned by event date.

    Records that cannot be parsed or lack a VIN or valid timestamp are quarantined with their raw
    JSON in ``rejected_records``. Returns the ``outcome`` of every record processed so far.
    """
    base_dir = resolve_output_folder(spark, output_dir)
    outcome = (
        when(~col("readable"), "unreadable")
        .when(expr("vin IS NULL OR vin = ''"), "no_vin")
        .when(isnull("stat_date"), "bad_time")
        .otherwise(ACCEPTED)
    )
    is_accepted = col("outcome") == ACCEPTED
    records = (
        with_event_time(
            decode_frames(read_stream(spark, data_dir, "frame_records", options))
        )
        .withColumn("outcome", outcome)
        .withColumn("json_text", when(~is_accepted, col("json_text")))
    )

    def split_by_outcome(
        batch_df: DataFrame, batch_id: int
    ) -> tuple[DataFrame, DataFrame]:
        batch_df = _with_batch_id(batch_df, batch_id)
        accepted_df = batch_df.filter(is_accepted).drop(
            "json_text", "readable", "outcome"
        )
        rejected_df = batch_df.filter(~is_accepted)
        return accepted_df, rejected_df.select(
            "rowkey", "outcome", "vin", "json_text", "batch_id"
        )

    accepted_df, rejected_df = split_by_outcome(records, 0)
    frames_table = ParquetTable.like(
        accepted_df, f"{base_dir}/ingested_frames", "stat_date", "batch_id"
    )
    quarantine_table = ParquetTable.like(
        rejected_df, f"{base_dir}/rejected_records", "batch_id", rebalance=False
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            for table, df in zip(
                (frames_table, quarantine_table), split_by_outcome(batch_df, batch_id)
            ):
                table.replace_partitions(df)

    run_stream(
        records.writeStream.foreachBatch(write_batch), frames_table.path, options
    )
    return (
        frames_table.read()
        .select("rowkey", lit(ACCEPTED).alias("outcome"), "vin", "stat_date")
        .unionByName(
            quarantine_table.read().select("rowkey", "outcome", "vin"),
            allowMissingColumns=True,
        )
    )


def stream_dedup_sleeping(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Append the first occurrence of each distinct reading per vehicle-day to ``fresh_frames``.

    Deduplication uses the reading hashes in the table, so there is no streaming state to expire.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/fresh_frames"
    frames = with_reading_hash(
        filter_on_time_frames(read_stream(spark, data_dir, "frames", options))
    )
    frames = frames.select(*FRESH_FRAME_COLUMNS, "reading")
    table = ParquetTable.like(frames, path, "pt")
    dedup_keys = ["vin", "pt", "reading"]

    def write_batch(batch_df: DataFrame) -> None:
        days = batch_df.select("vin", "pt").distinct()
        existing_df = lookup_join(
            table.read_partitions(days), days, days.columns, "left_semi", "reading"
        )
        table.append(
            keep_first_per_key(batch_df, dedup_keys, "rowkey").join(
                existing_df, dedup_keys, "left_anti"
            )
        )

    apply_changes(frames, write_batch, path, options)
    return table.read().drop("reading")
