"""Build per-vehicle timelines of each day's worst cell, worst probe and installed pack."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_union,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    isnotnull,
    map_from_entries,
    map_keys,
    struct,
    when,
)

from celldrift.functions.arrays import abs_values, argmax_position
from celldrift.functions.times import partition_to_date
from celldrift.operators.suspects import probe_deviation_array


def _collect_daily_map(
    history: DataFrame, map_column: str, **fields: Column
) -> DataFrame:
    """Return one row per vehicle, with a map from ``stat_date`` to a struct of ``fields``."""
    entry = struct(
        "stat_date", struct(*(value.alias(key) for key, value in fields.items()))
    )
    return history.groupBy("vin").agg(
        map_from_entries(collect_set(entry)).alias(map_column)
    )


def _collect_packs(vehicle_info: DataFrame, latest_pt: str) -> DataFrame:
    """Return one row per vehicle, with its history of ``packs`` and ``current`` register entry."""
    pack_snapshot = struct(partition_to_date("pt").alias("day"), "pack_code")
    register_entry = struct("car_type", "pkg_type", "pack_code")
    return vehicle_info.groupBy("vin").agg(
        collect_set(when(isnotnull("pack_code"), pack_snapshot)).alias("packs"),
        F.max(when(col("pt") == latest_pt, register_entry)).alias("current"),
    )


def build_vehicle_timelines(
    vehicles: DataFrame,
    soc_history: DataFrame,
    temp_history: DataFrame,
    vehicle_info: DataFrame,
    latest_pt: str,
) -> DataFrame:
    """Return one row per vehicle and day present in either history.

    ``latest_pt`` is the partition of the latest register snapshot. Every join and aggregation is
    keyed on ``vin`` alone, so tables bucketed by it are not shuffled.
    """
    mileage = col("end_mileage")
    probes = probe_deviation_array(temp_history)
    worst_cell = argmax_position("delta_soc")
    worst_probe = argmax_position(abs_values(probes))
    daily_soc = _collect_daily_map(
        soc_history, "soc", unit=worst_cell, value=array_max("delta_soc"), km=mileage
    )
    daily_temp = _collect_daily_map(
        temp_history,
        "temp",
        unit=worst_probe,
        value=get(probes, worst_probe - 1),
        km=mileage,
    )
    dates = array_union(
        *(coalesce(map_keys(name), array()) for name in ("soc", "temp"))
    )
    installed_pack = array_max(
        F.filter("packs", lambda pack: pack["day"] <= col("stat_date"))
    )
    return (
        vehicles.join(daily_soc, "vin", "left")
        .join(daily_temp, "vin", "left")
        .join(_collect_packs(vehicle_info, latest_pt), "vin", "left")
        .withColumn("stat_date", explode(dates))
        .withColumn("pack_code", installed_pack["pack_code"])
        .selectExpr(
            "vin",
            "stat_date",
            "soc[stat_date].unit AS soc_cell",
            "soc[stat_date].value AS soc_deviation",
            "temp[stat_date].unit AS probe",
            "temp[stat_date].value AS temp_deviation",
            "coalesce(soc[stat_date].km, temp[stat_date].km) AS mileage",
            "pack_code",
            "current.car_type",
            "current.pkg_type",
            "pack_code = current.pack_code AS still_fitted",
        )
    )
