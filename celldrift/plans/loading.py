"""Jobs that load raw records into stores once, so downstream jobs can avoid full scans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, octet_length, zeroifnull

from celldrift.functions.times import Day, as_date
from celldrift.sources.layout import VIN_BUCKETS
from celldrift.sources.storage import resolve_output_folder
from celldrift.sources.tables import read_table, table_folder
from celldrift.stores.clean_frames import CleanFrames
from celldrift.stores.row_store import RECORDS_PER_FILE, RowStore, with_key_parts

__all__ = ["incremental_record_load", "row_store_build", "row_store_read"]


def incremental_record_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    vin_buckets: int = VIN_BUCKETS,
) -> DataFrame:
    """Decode newly landed record files into ``clean_frames`` and return the full table.

    The table keeps the earliest frame of each vehicle reading, regardless of how the records were
    batched; ``dropped`` counts the reading's stale duplicates. ``landing_dir`` defaults to the
    ``frame_records`` folder. Alongside the table, ``clean_frames.files`` lists the loaded files and
    ``clean_frames.changes`` lists the vehicle-days that gained or lost a frame in each load.
    """
    store = CleanFrames(
        spark, f"{resolve_output_folder(spark, output_dir)}/clean_frames", vin_buckets
    )
    store.load(landing_dir or table_folder(spark, data_dir, "frame_records"))
    return store.frames.read().select(
        "rowkey", "vin", "stat_date", "total_current", "mileage", "vol_units", "dropped"
    )


def _get_row_store(spark: SparkSession, output_dir: str | None) -> RowStore:
    return RowStore(spark, f"{resolve_output_folder(spark, output_dir)}/row_store")


def row_store_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    records_per_file: int = RECORDS_PER_FILE,
    first_kept: Day | None = None,
) -> DataFrame:
    """Load raw records into the indexed ``row_store`` and summarize it by vehicle and day.

    Vehicle and day are parsed from the rowkey; malformed keys form one group with both null.
    Records already in the store are skipped. The store is read by ``row_store_read``, and by
    ``rowkey_scan`` and ``resistance_feature_daily`` when passed as their ``store_dir``.

    Days fragmented by repeated loads are compacted. If ``first_kept`` is set, earlier days expire.
    """
    store = _get_row_store(spark, output_dir)
    records = read_table(spark, data_dir, "frame_records")
    if first_kept:
        store.expire(first_kept)
        is_retained = f"key_day < DATE '{as_date(first_kept)}' IS NOT TRUE"
        records = with_key_parts(records).filter(is_retained).select(records.columns)
    store.load(records, records_per_file)
    store.compact(records_per_file)
    by_vehicle_day = with_key_parts(store.read()).groupBy("key_vin", "key_day")
    return by_vehicle_day.agg(
        count("*").alias("record_count"),
        F.min("rowkey").alias("first_rowkey"),
        F.max("rowkey").alias("last_rowkey"),
        zeroifnull(F.sum(octet_length("json_text"))).alias("text_bytes"),
    )


def row_store_read(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    vins: Sequence[str] | None = None,
    start_time: str | None = None,
    stop_time: str | None = None,
) -> DataFrame:
    """Read the given vehicles' raw records from ``row_store``, skipping files with no matches.

    ``vins`` defaults to vehicles with a workshop-confirmed pack fault, to provide evidence for the
    supplier. ``stop_time`` is exclusive. The store is built first if it does not exist.
    """
    store = _get_row_store(spark, output_dir)
    if not store.log.last():
        store.load(read_table(spark, data_dir, "frame_records"))
    if vins is None:
        faults = read_table(spark, data_dir, "inspections").filter("fault_found = 1")
        return store.read(faults.select("vin").distinct(), start_time, stop_time)
    return store.read(vins, start_time, stop_time)
