"""Streaming versions of the daily alarm and feature jobs, updated as frames arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, col, expr, isnotnull

from celldrift.functions import arrays
from celldrift.functions.packs import coded_capacity_ah
from celldrift.operators.alarms import find_alarm_days, with_alarm
from celldrift.operators.dedup import deduplicate_frames
from celldrift.operators.features import compute_probe_features
from celldrift.operators.frames import MAX_DELAY_DAYS, filter_on_time_frames
from celldrift.operators.models import filter_monitored_models
from celldrift.operators.resistance import with_resistance
from celldrift.operators.rests import (
    drop_stale_and_implausible,
    select_parked_frames,
    select_parked_raw_frames,
)
from celldrift.operators.slices import VEHICLE_DAY_KEYS
from celldrift.operators.steps import detect_current_steps
from celldrift.rules import FRAME_GAP_S, NCM, AlarmRule, RestRules
from celldrift.sources.storage import resolve_output_folder
from celldrift.sources.tables import read_table
from celldrift.streaming.runner import StreamOptions, read_stream
from celldrift.streaming.vehicle_days import maintain_vehicle_day_table

__all__ = [
    "stream_pack_voltage_alarm",
    "stream_temp_feature_daily",
    "stream_current_steps",
]

# Columns needed later to filter out stale and implausible parked frames.
_PARKED_COLUMNS = (*VEHICLE_DAY_KEYS, "rowkey", "plausible", "reading")


def stream_pack_voltage_alarm(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
    rules: RestRules = RestRules(),
    alarm_rule: AlarmRule = AlarmRule(),
) -> DataFrame:
    """Maintain ``live_pack_alarms`` to match the daily job's output on the frames received so far.

    An alarm is retracted if later frames push its share of the day's frames below the threshold.
    """
    frames = filter_monitored_models(
        read_stream(spark, data_dir, "frames", options),
        read_table(spark, data_dir, "pack_models"),
    )
    return maintain_vehicle_day_table(
        with_alarm(select_parked_frames(frames, rules), NCM).select(
            *_PARKED_COLUMNS, "alarm"
        ),
        lambda parked_df: find_alarm_days(
            drop_stale_and_implausible(parked_df), alarm_rule
        ),
        "alarm",
        f"{resolve_output_folder(spark, output_dir)}/live_pack_alarms",
        options,
    )


def stream_temp_feature_daily(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_delay_days: int = MAX_DELAY_DAYS,
    options: StreamOptions = StreamOptions(),
    rules: RestRules = RestRules(),
) -> DataFrame:
    """Maintain each probe's daily deviation in ``live_temp_features``, including late frames."""
    raw_frames = read_stream(spark, data_dir, "raw_frames", options)
    return maintain_vehicle_day_table(
        select_parked_raw_frames(raw_frames, rules, max_delay_days).select(
            *_PARKED_COLUMNS, "temp_units"
        ),
        lambda parked_df: compute_probe_features(drop_stale_and_implausible(parked_df)),
        "probe",
        f"{resolve_output_folder(spark, output_dir)}/live_temp_features",
        options,
    )


def _step_resistances(frames: DataFrame) -> DataFrame:
    is_adjacent = expr("abs(next_epoch_s - epoch_s)") < FRAME_GAP_S
    return with_resistance(
        detect_current_steps(deduplicate_frames(frames)).filter(is_adjacent)
    ).select(
        "rowkey",
        "next_rowkey",
        *VEHICLE_DAY_KEYS,
        "step_a",
        "median_res",
        array_max("resistance").alias("max_res"),
        arrays.argmax_position("resistance").alias("max_cell"),
    )


def stream_current_steps(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Estimate pack resistance from adjacent frames at current steps, in ``live_current_steps``.

    A late frame that falls between the two frames of a pair supersedes that pair.
    """
    frames = (
        filter_on_time_frames(read_stream(spark, data_dir, "frames", options))
        .filter(isnotnull("total_current"))
        .filter(arrays.has_expected_length("vol_units", "cells") & (col("cells") > 0))
        .filter(arrays.has_no_nulls("vol_units"))
        .withColumn("capacity_ah", coded_capacity_ah("pkg_type"))
        .select(
            *VEHICLE_DAY_KEYS,
            "rowkey",
            "epoch_s",
            "total_current",
            "capacity_ah",
            "vol_units",
        )
    )
    path = f"{resolve_output_folder(spark, output_dir)}/live_current_steps"
    return maintain_vehicle_day_table(
        frames, _step_resistances, "rowkey", path, options
    ).drop("stat_date")
