"""Per-frame unit conversion, time parsing and validation, for batch and streaming DataFrames."""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, datediff, isnotnull, when

from celldrift.functions import arrays
from celldrift.functions.times import day_of, epoch_seconds, partition_to_date
from celldrift.functions.units import (
    to_amperes,
    from_tenths,
    protocol_integer,
    to_volts,
)
from celldrift.rules import PROBE_RANGE

# Frames that arrive later than this are assumed to have an incorrect timestamp.
MAX_DELAY_DAYS = 7


def convert_to_engineering_units(raw_frames: DataFrame) -> DataFrame:
    """Convert raw frames to the types and units of the curated schema."""

    def parse_integer(name: str) -> Column:
        return protocol_integer(col(name))

    return raw_frames.withColumns(
        {
            "bir": parse_integer("bir"),
            "total_current": to_amperes(parse_integer("total_current")),
            "total_voltage": from_tenths(parse_integer("total_voltage")),
            "mileage": from_tenths(parse_integer("mileage")),
            "charging_status": parse_integer("charging_status"),
            "max_vofcells": to_volts(col("max_vofcells")),
            "min_vofcells": to_volts(col("min_vofcells")),
        }
    )


def with_event_time(frames: DataFrame) -> DataFrame:
    """Add ``stat_date`` and ``epoch_s`` from ``sending_time``; both are null if it is invalid."""
    return frames.withColumns(
        {"stat_date": day_of("sending_time"), "epoch_s": epoch_seconds("sending_time")}
    )


def with_arrival_delay(frames: DataFrame) -> DataFrame:
    """Add the :func:`with_event_time` columns and ``delay_days``, the days from sending to arrival."""
    return with_event_time(frames).withColumn(
        "delay_days", datediff(partition_to_date("pt"), "stat_date")
    )


def filter_on_time_frames(frames: DataFrame, max_delay_days: int = 0) -> DataFrame:
    """Keep frames that arrived on the day they were sent, or at most ``max_delay_days`` later."""
    return with_arrival_delay(frames).filter(
        col("delay_days").between(0, max_delay_days)
    )


def build_cell_checks() -> dict[str, Column]:
    """Return the chemistry-independent validation checks for the cell array, keyed by name."""
    return {
        "cell_count": arrays.has_expected_length("vol_units", "cells"),
        "cells_equal": arrays.is_non_constant("vol_units"),
    }


def build_probe_checks() -> dict[str, Column]:
    """Return the validation checks for the probe array, keyed by name.

    A stuck controller reports the same value for all probes, often except for the first.
    """
    return {
        "probe_count": arrays.has_expected_length("temp_units", "probes"),
        "probe_range": arrays.all_between("temp_units", *PROBE_RANGE),
        "probes_equal": arrays.is_non_constant_after_first("temp_units"),
    }


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return functools.reduce(operator.and_, conditions)


def first_failed_check(checks: Mapping[str, Column]) -> Column:
    """Return the name of the first check that is false or null, or null if all pass."""
    failures = (when(check, None).otherwise(name) for name, check in checks.items())
    return coalesce(*failures)


def with_rejection_reason(frames: DataFrame) -> DataFrame:
    """Add ``reason``, the first validation check a frame fails. Requires the cell limit columns."""
    cell_checks = build_cell_checks()
    probe_checks = build_probe_checks()
    checks = {
        "time": isnotnull(day_of("sending_time")),
        "pack_voltage": col("total_voltage") != 0,
        "cell_count": cell_checks["cell_count"],
        "probe_count": probe_checks["probe_count"],
        "cell_range": arrays.all_between("vol_units", col("low_mv"), col("high_mv")),
        "cells_equal": cell_checks["cells_equal"],
        "probe_range": probe_checks["probe_range"],
        "probes_equal": probe_checks["probes_equal"],
    }
    return frames.withColumn("reason", first_failed_check(checks))
