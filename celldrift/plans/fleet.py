"""Vehicle register jobs: latest snapshot, cell count validation and pack swap history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    isnotnull,
    lit,
    when,
)

from celldrift.functions.packs import coded_capacity_ah, coded_cell_count
from celldrift.operators import register
from celldrift.operators.suspects import with_soc_peak
from celldrift.sources.sinks import ParquetTable
from celldrift.sources.storage import (
    checkpoint,
    resolve_output_folder,
    read_marker,
    write_note,
)
from celldrift.sources.tables import read_vehicle_info, read_table

__all__ = ["latest_snapshot", "pack_cell_count", "pack_swap_history"]

PERIOD_KEYS = ("vin", "valid_from")


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current model, pack and last known location of each registered vehicle."""
    vehicle_info = read_vehicle_info(spark, data_dir)
    vehicles = register.get_latest_snapshot(
        vehicle_info, "car_type", "declare_type", "pkg_type", "pack_code"
    )
    locations = register.get_last_known_locations(
        read_table(spark, data_dir, "vehicle_locations")
    )
    return vehicles.join(locations, "vin", "left")


def pack_cell_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the cell count encoded in each vehicle's pack type with the count in its frames.

    A high mismatch count means the register has the wrong pack, and therefore the wrong capacity.
    """
    vehicles = register.get_latest_snapshot(
        read_vehicle_info(spark, data_dir), "pkg_type"
    )
    pack_specs = vehicles.withColumns(
        {
            "coded_cells": coded_cell_count("pkg_type"),
            "coded_ah": coded_capacity_ah("pkg_type"),
        }
    )
    frames = read_table(spark, data_dir, "frames").filter(isnotnull("cells"))
    frame_counts = frames.groupBy("vin", "cells").agg(
        count_distinct("rowkey").alias("frames")
    )
    mismatch_count = expr("sum(if(cells != coded_cells, frames, 0))")
    return (
        pack_specs.join(frame_counts, "vin", "left")
        .groupBy(pack_specs.columns)
        .agg(
            coalesce(F.sum("frames"), lit(0)).alias("frame_count"),
            when(isnotnull("coded_cells"), mismatch_count).alias("mismatch_count"),
        )
    )


def _merge_late_snapshot(
    table: ParquetTable, snapshot: DataFrame, all_snapshots: DataFrame
) -> None:
    """Rebuild the pack periods of the vehicles in a late snapshot from ``all_snapshots``."""
    affected_vins = register.snapshots_to_pack_periods(snapshot).select("vin")
    snapshot_periods = register.snapshots_to_pack_periods(all_snapshots).join(
        affected_vins, "vin", "left_semi"
    )
    new_periods = checkpoint(register.merge_pack_periods(snapshot_periods))
    old_periods = table.read().join(affected_vins, "vin", "left_semi")
    table.upsert(
        new_periods,
        PERIOD_KEYS,
        superseded=checkpoint(old_periods.unionByName(new_periods)),
    )


def update_pack_periods(vehicle_info: DataFrame, path: str) -> DataFrame:
    """Incrementally merge unprocessed snapshots into the pack periods table.

    The first run bulk-loads all but the latest snapshot. After that, snapshots are merged one at a
    time and may arrive out of order. Only partitions containing changed periods are rewritten.
    """
    spark = vehicle_info.sparkSession

    def filter_snapshots(days: list[str]) -> DataFrame:
        return vehicle_info.filter(col("pt").isin(days))

    days = sorted(row.pt for row in vehicle_info.select("pt").distinct().collect())
    initial_periods = register.merge_pack_periods(
        register.snapshots_to_pack_periods(filter_snapshots(days[:-1]))
    )
    table = ParquetTable.like(initial_periods, path, "valid_from")
    marker_path = f"{path}.merged_snapshots"
    if read_marker(spark, marker_path) is None:
        table.replace_partitions(initial_periods)
        write_note(spark, marker_path, " ".join(days[:-1]))

    table.finish_rewrite()
    merged_days = read_marker(spark, marker_path).split()
    for day in sorted(set(days) - set(merged_days)):
        merged_days.append(day)
        if day == max(merged_days):
            changed_periods = register.get_changed_pack_periods(
                table.read(), filter_snapshots([day])
            )
            table.upsert(checkpoint(changed_periods), PERIOD_KEYS)
        else:
            _merge_late_snapshot(
                table, filter_snapshots([day]), filter_snapshots(merged_days)
            )
        write_note(spark, marker_path, " ".join(merged_days))
    return table.read()


def pack_swap_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each vehicle's pack validity periods with the peak deviation in each period.

    The periods are stored in ``pack_periods``, a slowly changing dimension.
    """
    periods = update_pack_periods(
        read_table(spark, data_dir, "vehicle_info"),
        f"{resolve_output_folder(spark, output_dir)}/pack_periods",
    ).select(*PERIOD_KEYS, "valid_to", "pack_code", "snapshot_count")
    daily_peaks = (
        with_soc_peak(read_table(spark, data_dir, "soc_history"))
        .selectExpr("vin AS measured_vin", "stat_date", "max_diff")
        .distinct()
    )
    join_condition = expr(
        "vin = measured_vin AND stat_date >= valid_from"
        " AND (stat_date < valid_to OR valid_to IS NULL)"
    )
    return (
        periods.join(daily_peaks, join_condition, "left")
        .groupBy(periods.columns)
        .agg(count("max_diff").alias("feature_days"), F.max("max_diff").alias("peak"))
    )
