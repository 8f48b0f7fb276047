"""Select the frames of parked vehicles and group them into rest periods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from celldrift.functions import arrays
from celldrift.functions.units import to_volts
from celldrift.operators.dedup import drop_stale_frames, with_reading_hash
from celldrift.operators.frames import (
    all_of,
    convert_to_engineering_units,
    build_probe_checks,
    filter_on_time_frames,
)
from celldrift.operators.models import with_cell_limits
from celldrift.operators.runs import filter_long_runs, summarize_runs
from celldrift.operators.slices import FRAME_KEYS, VEHICLE_DAY_KEYS
from celldrift.rules import NCM, NOT_CHARGING, RestRules


def is_parked(rules: RestRules) -> Column:
    """Return whether the vehicle is not charging and its pack current is near zero."""
    is_idle = col("total_current").between(-rules.max_current_a, rules.max_current_a)
    return (col("charging_status") == NOT_CHARGING) & is_idle


def is_reported_voltage_within(low_v: Column | float, high_v: Column | float) -> Column:
    """Return whether the controller-reported min and max cell voltages are within the limits."""
    return (col("min_vofcells") >= low_v) & (col("max_vofcells") <= high_v)


def select_parked_frames(
    frames: DataFrame, rules: RestRules, max_delay_days: int = 0
) -> DataFrame:
    """Return on-time parked frames, flagged ``plausible`` if their pack data is complete and valid.

    Implausible frames are flagged rather than dropped because deduplication runs first:
    the stale duplicates of an implausible reading must be removed along with it.
    """
    is_plausible = all_of(
        [
            col("cells") >= rules.min_cells,
            col("probes") >= rules.min_probes,
            is_reported_voltage_within(
                rules.lowest_reported_v, rules.highest_reported_v
            ),
            arrays.has_expected_length("vol_units", "cells"),
            arrays.has_no_nulls("vol_units"),
            *build_probe_checks().values(),
        ]
    )
    parked_frames = frames.filter(is_parked(rules) & (col("total_voltage") != 0))
    return with_reading_hash(
        filter_on_time_frames(parked_frames, max_delay_days)
    ).withColumn("plausible", is_plausible)


def apply_cell_voltage_checks(
    parked_frames: DataFrame, low_mv: Column, high_mv: Column
) -> DataFrame:
    """Clear ``plausible`` unless the cell voltages are within the limits and not all equal.

    The limits also apply to the controller-reported minimum and maximum.
    """
    has_valid_voltages = (
        is_reported_voltage_within(to_volts(low_mv), to_volts(high_mv))
        & (array_min("vol_units") >= low_mv)
        & (array_max("vol_units") <= high_mv)
        & arrays.is_non_constant("vol_units")
    )
    return parked_frames.withColumn("plausible", col("plausible") & has_valid_voltages)


def select_parked_raw_frames(
    raw_frames: DataFrame, rules: RestRules, max_delay_days: int = 0
) -> DataFrame:
    """Apply :func:`select_parked_frames` to raw frames. They have no model, so NCM limits apply."""
    low_mv = lit(NCM.low_mv)
    high_mv = lit(NCM.high_mv)
    frames = convert_to_engineering_units(raw_frames).filter(
        is_reported_voltage_within(to_volts(low_mv), to_volts(high_mv))
    )
    return apply_cell_voltage_checks(
        select_parked_frames(frames, rules, max_delay_days), low_mv, high_mv
    )


def drop_stale_and_implausible(parked_frames: DataFrame) -> DataFrame:
    """Keep the earliest frame per reading from :func:`select_parked_frames`, if it is plausible.

    This shuffles, so derive values from the arrays beforehand to avoid shuffling the arrays.
    Implausible frames are only needed to remove their duplicates, so their arrays are nulled first.
    """
    array_columns = [
        name for name in ("vol_units", "temp_units") if name in parked_frames.columns
    ]
    pruned_frames = parked_frames.withColumns(
        {name: when(col("plausible"), col(name)) for name in array_columns}
    )
    return drop_stale_frames(pruned_frames).filter("plausible")


def select_valid_parked_frames(
    frames: DataFrame, pack_models: DataFrame, rules: RestRules
) -> DataFrame:
    """Return deduplicated, plausible parked frames within their chemistry's cell voltage limits."""
    parked_frames = with_cell_limits(select_parked_frames(frames, rules), pack_models)
    return drop_stale_and_implausible(
        apply_cell_voltage_checks(parked_frames, col("low_mv"), col("high_mv"))
    )


def select_settled_frames(
    valid_frames: DataFrame, rules: RestRules, *extra_columns: str
) -> DataFrame:
    """Return the frames of rest periods long enough to show open-circuit voltages.

    Retains the frame keys, model, cell voltages and any ``extra_columns``.
    """
    frames = valid_frames.select(
        *FRAME_KEYS, "declare_type", "vol_units", *extra_columns
    )
    return filter_long_runs(frames, rules.gap_s, rules.longer_than_s)


def build_rest_periods(
    valid_frames: DataFrame, rules: RestRules, *extra_columns: str
) -> DataFrame:
    """Return one row per rest period, numbered by ``rest_no`` within the vehicle-day.

    The ``first_frame`` and ``last_frame`` structs hold the model and any ``extra_columns``.
    """
    frame_struct = struct("declare_type", *extra_columns)
    endpoint_aggs = (
        min_by(frame_struct, "frame_no").alias("first_frame"),
        max_by(frame_struct, "frame_no").alias("last_frame"),
        max_by("declare_type", "frame_no").alias("declare_type"),
    )
    day_window = Window.partitionBy(*VEHICLE_DAY_KEYS).orderBy("run_no")
    return (
        summarize_runs(
            valid_frames.select(*FRAME_KEYS, "declare_type", *extra_columns),
            rules.gap_s,
            *endpoint_aggs,
        )
        .filter(col("duration_s") > rules.longer_than_s)
        .withColumn("rest_no", row_number().over(day_window))
    )
