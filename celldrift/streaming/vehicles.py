"""Streaming jobs that maintain tables with one row per vehicle."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from celldrift.functions.times import as_date, as_partition, date_to_partition
from celldrift.operators import suspects
from celldrift.operators.frames import with_arrival_delay
from celldrift.operators.slices import VEHICLE_DAY_KEYS
from celldrift.rules import SuspectRule
from celldrift.sources import storage
from celldrift.sources.sinks import ParquetTable
from celldrift.sources.tables import latest_day
from celldrift.streaming.keyed_table import KeyedTable
from celldrift.streaming.runner import StreamOptions, apply_changes, read_stream

__all__ = ["stream_latest_vehicle_state", "stream_suspect_watchlist"]


def stream_latest_vehicle_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Upsert each vehicle's latest frame and latest positive mileage into ``vehicle_state``.

    Frames dated after their arrival are ignored, since one would permanently mask valid frames.
    The state holds one small row per vehicle, and a batch rewrites only its vehicles' buckets.
    """
    frames = with_arrival_delay(read_stream(spark, data_dir, "frames", options)).filter(
        "delay_days >= 0"
    )
    order_cols = ("sending_time", "rowkey")
    state_cols = ("soc", "charging_status", "total_voltage")
    latest_by_vin = frames.groupBy("vin").agg(
        F.max(struct(*order_cols, *state_cols)).alias("newest"),
        F.max(when(col("mileage") > 0, struct(*order_cols, "mileage"))).alias(
            "odometer"
        ),
    )
    latest_cols = (f"newest.{name}" for name in ("rowkey", "sending_time", *state_cols))
    states = latest_by_vin.select("vin", *latest_cols, "odometer.mileage")

    path = f"{storage.resolve_output_folder(spark, output_dir)}/vehicle_state"
    table = KeyedTable.like(states, path, ["vin"], options.vin_buckets)
    apply_changes(states, table.put, path, options)
    return table.read()


def stream_suspect_watchlist(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
    rule: SuspectRule = SuspectRule(),
) -> DataFrame:
    """Keep ``watchlist`` in sync with the weekly screening of the daily features received so far.

    The lookback window advances with the latest date across the fleet, so a vehicle that stops
    reporting can drop off the list. The few days above the threshold are therefore stored in a
    table rather than in per-vehicle state. Each micro-batch screens only the partitions within
    the window and applies the resulting changes.
    """
    daily_peaks = suspects.with_soc_peak(
        read_stream(spark, data_dir, "soc_history", options)
    )
    daily_peaks = daily_peaks.select(*VEHICLE_DAY_KEYS, "max_diff", "pt")

    path = f"{storage.resolve_output_folder(spark, output_dir)}/watchlist"
    day_markers_dir = f"{path}.newest_days"
    evidence_table = ParquetTable.like(daily_peaks, f"{path}.evidence", "pt")
    watchlist = KeyedTable.like(
        suspects.screen_vehicles(daily_peaks, rule), path, ["vin"], options.vin_buckets
    )

    def process_batch(batch: DataFrame) -> None:
        storage.write_note(
            spark, f"{day_markers_dir}/{as_partition(latest_day(batch))}", "seen"
        )
        run_day = as_date(
            max(storage.list_children(spark, day_markers_dir))
        ) + timedelta(days=1)
        new_evidence = suspects.evidence(
            suspects.filter_lookback_window(batch, run_day, rule), rule
        )
        evidence_table.append_missing(
            new_evidence.withColumn("pt", date_to_partition("stat_date")),
            VEHICLE_DAY_KEYS,
        )

        recent_evidence = suspects.filter_lookback_window(
            evidence_table.read(), run_day, rule
        )
        watchlist.replace(suspects.screen_vehicles(recent_evidence, rule))

    apply_changes(daily_peaks, process_batch, path, options)
    return watchlist.read()
