"""Frame ingestion jobs: row store scans, JSON decoding, curation and late frame backfill."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    upper,
    when,
)

from celldrift.functions.times import Day
from celldrift.operators.dedup import deduplicate_frames
from celldrift.operators.frames import (
    MAX_DELAY_DAYS,
    convert_to_engineering_units,
    with_arrival_delay,
    with_event_time,
)
from celldrift.operators.joins import lookup_join
from celldrift.operators.register import MODEL_COLUMNS, get_latest_snapshot
from celldrift.operators.rowscan import scan_ranges
from celldrift.sources.records import decode_frames, decode_sub_systems
from celldrift.sources.sinks import ParquetTable, publish_days
from celldrift.sources.storage import resolve_output_folder
from celldrift.sources.tables import read_vehicle_info, read_table
from celldrift.stores.row_store import RowStore

__all__ = [
    "rowkey_scan",
    "json_frames",
    "unnest_packs",
    "curate_frames",
    "late_frame_backfill",
]


def rowkey_scan(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Fetch the raw records that analysts have requested by vehicle and time range.

    Returns one row per request and record, so a record can repeat across overlapping requests. If
    ``store_dir`` points to a store written by ``row_store_build``, files that cannot match are
    skipped.
    """
    requests = read_table(spark, data_dir, "scan_requests")
    if store_dir:
        matches = RowStore.open(spark, store_dir).scan(requests)
    else:
        matches = scan_ranges(read_table(spark, data_dir, "frame_records"), requests)
    return matches.select(
        "request_id", "rowkey", upper("vin").alias("vin"), "json_text"
    )


def _filter_new_records(records: DataFrame, *tables: ParquetTable) -> DataFrame:
    """Return the records whose rowkey is not in any of the tables, without parsing their JSON."""
    if not any(table.exists() for table in tables):
        return records
    new_keys = records.select("rowkey")
    for table in tables:
        new_keys = new_keys.join(table.read(), "rowkey", "left_anti")
    return lookup_join(records, new_keys, "rowkey", "left_semi")


def json_frames(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode row store records into typed frames. Reruns parse only new records.

    Frames are appended to ``decoded_frames``. Malformed records are quarantined with their raw text
    in ``unreadable_records``. Returns the union of both tables: one row per record, with a
    ``readable`` flag.
    """
    folder = resolve_output_folder(spark, output_dir)
    records = read_table(spark, data_dir, "frame_records")
    schema_template = decode_frames(records).drop("json_text")
    frame_table = ParquetTable.like(schema_template, f"{folder}/decoded_frames")
    quarantine_table = ParquetTable.like(records, f"{folder}/unreadable_records")
    for table, condition in (
        (frame_table, "readable"),
        (quarantine_table, "NOT readable"),
    ):
        table.append(
            decode_frames(
                _filter_new_records(records, frame_table, quarantine_table)
            ).filter(condition)
        )
    quarantined_records = quarantine_table.read().select(
        "rowkey", lit(False).alias("readable")
    )
    return frame_table.read().unionByName(quarantined_records, allowMissingColumns=True)


def unnest_packs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each readable record into its battery subsystems and check their declared counts."""
    return decode_sub_systems(read_table(spark, data_dir, "frame_records"))


def curate_frames(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_days: Sequence[Day] | None = None,
) -> DataFrame:
    """Cast raw frames, convert them to engineering units and enrich them with the vehicle model.

    Overwrites the load days' partitions of ``curated_frames`` and ``unplaced_frames``. The latter
    holds frames with an invalid timestamp or unknown pack, in raw form, with the rejection reason.
    """
    folder = resolve_output_folder(spark, output_dir)
    raw_frames = read_table(spark, data_dir, "raw_frames", load_days)
    vehicles = get_latest_snapshot(read_vehicle_info(spark, data_dir), *MODEL_COLUMNS)
    reject_reason = when(isnull("stat_date"), "invalid_time")
    reject_reason = reject_reason.when(isnull("pkg_type"), "unknown_pack")
    enriched_frames = lookup_join(
        with_event_time(raw_frames), vehicles, "vin", "left", spread_by="rowkey"
    )
    flagged_frames = enriched_frames.withColumn("reason", reject_reason)

    rejected_frames = flagged_frames.filter(isnotnull("reason")).select(
        *raw_frames.columns, "reason"
    )
    publish_days(
        deduplicate_frames(rejected_frames),
        f"{folder}/unplaced_frames",
        raw_frames,
        load_days,
    )

    curated_frames = convert_to_engineering_units(
        deduplicate_frames(flagged_frames.filter(isnull("reason")))
    ).select(
        "rowkey",
        "vin",
        "stat_date",
        "epoch_s",
        "bir",
        "total_current",
        "total_voltage",
        "mileage",
        "charging_status",
        "max_vofcells",
        "min_vofcells",
        col("vol_units").cast("array<double>"),
        col("temp_units").cast("array<double>"),
        *MODEL_COLUMNS,
        "pt",
    )
    return publish_days(
        curated_frames, f"{folder}/curated_frames", raw_frames, load_days
    )


def late_frame_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_days: Sequence[Day] | None = None,
    max_delay_days: int = MAX_DELAY_DAYS,
) -> DataFrame:
    """Write frames partitioned by event date and count the late arrivals for each day.

    Days with late frames need their features recomputed. Frames that share a rowkey are duplicates,
    so the upsert into ``frames_by_sending_day`` is insert-only and never rewrites a file. Frames
    that have an invalid timestamp, are future-dated or arrive too late go to ``misdated_frames``.
    """
    folder = resolve_output_folder(spark, output_dir)
    frames = with_arrival_delay(read_table(spark, data_dir, "frames", load_days))
    delay = col("delay_days")

    target_table = ParquetTable.like(
        frames, f"{folder}/frames_by_sending_day", "stat_date"
    )
    on_time_frames = frames.filter(delay == 0)
    late_frames = frames.filter(delay.between(1, max_delay_days))
    target_table.append_missing(deduplicate_frames(on_time_frames), ["rowkey"])
    target_table.append_missing(deduplicate_frames(late_frames), ["rowkey"])

    reject_reason = (
        when(delay.isNull(), "invalid_time")
        .when(delay < 0, "ahead")
        .when(delay > max_delay_days, "too_late")
    )
    rejected_frames = frames.withColumn("reason", reject_reason).filter(
        isnotnull("reason")
    )
    publish_days(
        deduplicate_frames(rejected_frames),
        f"{folder}/misdated_frames",
        frames,
        load_days,
    )

    return (
        target_table.read()
        .groupBy("stat_date")
        .agg(
            count("*").alias("frame_count"),
            count_if(delay > 0).alias("late_count"),
            count_distinct(when(delay > 0, col("vin"))).alias("late_vehicles"),
            F.max(delay).alias("max_delay_days"),
        )
    )
