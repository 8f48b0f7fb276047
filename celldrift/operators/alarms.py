"""Detect whole-pack under- and over-voltage in parked vehicles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from celldrift.functions.packs import pack_alarm, voltage_flags
from celldrift.operators.slices import VEHICLE_DAY_KEYS
from celldrift.rules import AlarmRule, CellLimits


def with_alarm(parked_frames: DataFrame, limits: CellLimits) -> DataFrame:
    """Add each frame's ``alarm``: ``under``, ``over`` or null."""
    return parked_frames.withColumn(
        "alarm", pack_alarm("vol_units", limits.under_mv, limits.over_mv)
    )


def find_alarm_days(
    frames: DataFrame, rule: AlarmRule, carry: Sequence[str] = ()
) -> DataFrame:
    """Return one row per vehicle-day and ``alarm`` that meets the rule's frame count and share.

    The ``carry`` columns are taken from the day's latest frame across all raised alarms.
    """

    def aggregate_alarm(alarm: str) -> Column:
        has_alarm = col("alarm") == alarm
        return struct(
            lit(alarm).alias("alarm"),
            count_if(has_alarm).alias("frame_count"),
            F.max(when(has_alarm, struct("rowkey", *carry))).alias("last_frame"),
        )

    def is_raised(alarm: Column) -> Column:
        count = alarm["frame_count"]
        return (count >= rule.min_frames) & (
            count / col("day_frames") >= rule.min_share
        )

    daily_alarms = frames.groupBy(*VEHICLE_DAY_KEYS).agg(
        F.count("*").alias("day_frames"),
        array(aggregate_alarm("under"), aggregate_alarm("over")).alias("alarms"),
    )
    return (
        daily_alarms.withColumn("alarms", F.filter("alarms", is_raised))
        .select("*", array_max("alarms.last_frame").alias("latest"), inline("alarms"))
        .select(
            *VEHICLE_DAY_KEYS,
            "alarm",
            "frame_count",
            "day_frames",
            *(f"latest.{name}" for name in carry),
        )
    )


def with_flag_pattern(parked_frames: DataFrame) -> DataFrame:
    """Add ``vol_flag``, the comma-separated voltage flags. Requires the cell limit columns."""
    flags = voltage_flags("vol_units", col("under_mv"), col("over_mv"))
    return parked_frames.withColumn(
        "vol_flag", array_join(flags.cast("array<string>"), ",")
    )


def compute_flag_ratios(frames: DataFrame) -> DataFrame:
    """Compute the frame count and share of each ``vol_flag`` value per vehicle-day."""
    counts = frames.groupBy(*VEHICLE_DAY_KEYS, "vol_flag").agg(
        F.count("*").alias("frame_count")
    )
    daily_total = F.sum("frame_count").over(Window.partitionBy(*VEHICLE_DAY_KEYS))
    return counts.withColumn("frame_share", col("frame_count") / daily_total)
