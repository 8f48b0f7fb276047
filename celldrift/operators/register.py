"""Vehicle register operators: latest snapshot, last known locations and battery pack history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, isnotnull, isnull, lag, lead, lit
from pyspark.sql.types import StructType

from celldrift.functions.times import as_partition, partition_to_date
from celldrift.operators.dedup import keep_first_per_key

MODEL_COLUMNS = ("car_type", "pkg_type", "declare_type")


def get_latest_snapshot(vehicle_info: DataFrame, *columns: str) -> DataFrame:
    """Return one row per vehicle in the latest snapshot, with ``vin`` and the given columns."""
    latest_partition = vehicle_info.select(F.max("pt")).scalar()
    return (
        vehicle_info.filter(col("pt") == latest_partition)
        .select("vin", *columns)
        .distinct()
    )


def with_model_columns(
    df: DataFrame, vehicle_info: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the ``MODEL_COLUMNS`` to results that have a few rows per vehicle.

    In a replay, ``vin`` is a struct of the VIN and run day. All runs use the same snapshot.
    """
    models = get_latest_snapshot(vehicle_info, *MODEL_COLUMNS)
    if isinstance(df.schema["vin"].dataType, StructType):
        models = models.withColumnRenamed("vin", "registered")
        return df.join(models, col("vin.vin") == col("registered"), how).drop(
            "registered"
        )
    return df.join(models, "vin", how)


def get_locations_on_day(vehicle_locations: DataFrame, day: date) -> DataFrame:
    """Return each vehicle's province and city as recorded on the given day."""
    day_locations = vehicle_locations.filter(col("pt") == as_partition(day))
    return day_locations.select("vin", "province", "city").distinct()


def get_last_known_locations(vehicle_locations: DataFrame) -> DataFrame:
    """Return each vehicle's latest location with a non-null province, dated by ``located_on``."""
    latest_locations = keep_first_per_key(
        vehicle_locations.filter(isnotnull("province")), ["vin"], desc("pt")
    )
    return latest_locations.select(
        "vin", "province", "city", partition_to_date("pt").alias("located_on")
    )


def snapshots_to_pack_periods(snapshots: DataFrame) -> DataFrame:
    """Convert each snapshot row with a non-null ``pack_code`` into a single-snapshot period."""
    snapshot_date = partition_to_date("pt")
    pack_snapshots = (
        snapshots.filter(isnotnull("pack_code"))
        .select("vin", "pack_code", "pt")
        .distinct()
    )
    return pack_snapshots.select(
        "vin",
        "pack_code",
        snapshot_date.alias("valid_from"),
        snapshot_date.alias("last_seen"),
        lit(1).cast("bigint").alias("snapshot_count"),
    )


def merge_pack_periods(periods: DataFrame) -> DataFrame:
    """Merge consecutive periods with the same ``pack_code``; ``valid_to`` is the next start."""
    vehicle_window = Window.partitionBy("vin").orderBy("valid_from")
    pack_changed = col("pack_code") != lag("pack_code").over(vehicle_window)
    return (
        periods.withColumn("swapped", pack_changed)
        .withColumn("period_no", count_if("swapped").over(vehicle_window))
        .groupBy("vin", "period_no", "pack_code")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max("last_seen").alias("last_seen"),
            F.sum("snapshot_count").alias("snapshot_count"),
        )
        .withColumn("valid_to", lead("valid_from").over(vehicle_window))
        .drop("period_no")
    )


def get_changed_pack_periods(periods: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the periods that new snapshots extend, close or open, ignoring rows already merged."""
    open_periods = periods.filter(isnull("valid_to")).drop("valid_to")
    watermarks = open_periods.select("vin", col("last_seen").alias("merged_until"))
    new_periods = (
        snapshots_to_pack_periods(snapshots)
        .join(watermarks, "vin", "left")
        .filter("merged_until IS NULL OR valid_from > merged_until")
        .drop("merged_until")
    )
    return merge_pack_periods(
        open_periods.join(new_periods, "vin", "left_semi").unionByName(new_periods)
    )
