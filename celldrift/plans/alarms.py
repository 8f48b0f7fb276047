"""Daily alarms for whole-pack undervoltage and overvoltage at rest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from celldrift.functions.times import Day, date_to_partition
from celldrift.operators.alarms import (
    find_alarm_days,
    compute_flag_ratios,
    with_alarm,
    with_flag_pattern,
)
from celldrift.operators.models import (
    filter_by_chemistry,
    filter_monitored_models,
    filter_vehicles_by_chemistry,
    with_cell_limits,
)
from celldrift.operators.notices import build_pack_warnings
from celldrift.operators.register import MODEL_COLUMNS
from celldrift.operators.rests import drop_stale_and_implausible, select_parked_frames
from celldrift.rules import LFP, NCM, AlarmRule, RestRules
from celldrift.sources.sinks import ParquetTable
from celldrift.sources.storage import checkpoint, resolve_output_folder
from celldrift.sources.tables import read_table

__all__ = ["pack_voltage_alarm", "pack_voltage_alarm_lfp", "pack_voltage_flags"]


def _append_alarms(alarms: DataFrame, path: str, day: str, kind: str) -> DataFrame:
    """Append alarms that are not already in their date partition.

    The alarm set is small, so it is checkpointed to avoid recomputation.
    """
    alarms = checkpoint(alarms)
    alarms_with_pt = alarms.withColumn("pt", date_to_partition(day))
    ParquetTable.like(alarms_with_pt, path, "pt").append_missing(
        alarms_with_pt, ["vin", "pt", kind]
    )
    return alarms


def compute_new_pack_warnings(
    spark: SparkSession,
    data_dir: str,
    load_days: Sequence[Day] | None = None,
    rules: RestRules = RestRules(),
    alarm_rule: AlarmRule = AlarmRule(),
) -> DataFrame:
    """Compute the rows of :func:`pack_voltage_alarm` without writing them."""
    frames = filter_monitored_models(
        read_table(spark, data_dir, "frames", load_days),
        read_table(spark, data_dir, "pack_models"),
    )
    classified_frames = drop_stale_and_implausible(
        with_alarm(select_parked_frames(frames, rules), NCM)
    )
    return build_pack_warnings(
        find_alarm_days(
            classified_frames, alarm_rule, carry=["mileage", *MODEL_COLUMNS]
        )
    )


def pack_voltage_alarm(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_days: Sequence[Day] | None = None,
    rules: RestRules = RestRules(),
    alarm_rule: AlarmRule = AlarmRule(),
) -> DataFrame:
    """Generate whole-pack undervoltage and overvoltage warnings for monitored models.

    By default, all cells must breach the limit in at least half of a day's resting frames.
    Warnings are appended to their date partition in ``pack_warnings``. Existing rows are
    preserved, and reruns do not create duplicates.
    """
    warnings = compute_new_pack_warnings(spark, data_dir, load_days, rules, alarm_rule)
    path = f"{resolve_output_folder(spark, output_dir)}/pack_warnings"
    return _append_alarms(warnings, path, "start_time", "fault_details")


def pack_voltage_alarm_lfp(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_days: Sequence[Day] | None = None,
    rules: RestRules = RestRules(),
    alarm_rule: AlarmRule = AlarmRule(),
) -> DataFrame:
    """Append whole-pack alarms for LFP models to ``lfp_pack_alarms``, using LFP voltage limits."""
    models = read_table(spark, data_dir, "pack_models")
    frames = filter_vehicles_by_chemistry(
        "LFP", read_table(spark, data_dir, "frames", load_days), models
    )
    classified_frames = drop_stale_and_implausible(
        with_alarm(select_parked_frames(frames, rules), LFP)
    )
    lfp_frames = filter_by_chemistry(with_cell_limits(classified_frames, models), "LFP")
    alarm_days = find_alarm_days(lfp_frames, alarm_rule, carry=["mileage"])
    frame_share = expr("frame_count / day_frames AS frame_share")
    alarms = alarm_days.select(
        "vin", "stat_date", "alarm", "frame_count", frame_share, "mileage"
    )
    path = f"{resolve_output_folder(spark, output_dir)}/lfp_pack_alarms"
    return _append_alarms(alarms, path, "stat_date", "alarm")


def pack_voltage_flags(
    spark: SparkSession, data_dir: str, rules: RestRules = RestRules()
) -> DataFrame:
    """Compute the distribution of voltage flag patterns over each vehicle-day's resting frames.

    A pattern lists the distinct flags of a frame's cells: 0 normal, 1 undervoltage, 2 overvoltage.
    Mixed patterns indicate partial faults that the whole-pack alarms do not detect.
    """
    parked_frames = select_parked_frames(read_table(spark, data_dir, "frames"), rules)
    frames_with_limits = with_cell_limits(
        parked_frames, read_table(spark, data_dir, "pack_models")
    )
    return compute_flag_ratios(
        drop_stale_and_implausible(with_flag_pattern(frames_with_limits))
    )
