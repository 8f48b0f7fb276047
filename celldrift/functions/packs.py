"""Column expressions derived from a battery pack's type code, voltages and current."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    floor,
    forall,
    regexp_extract,
    substring_index,
    transform,
    try_divide,
    when,
    zip_with,
)

from celldrift.functions.units import protocol_integer

NORMAL_FLAG, UNDER_FLAG, OVER_FLAG = 0, 1, 2


def coded_capacity_ah(pkg_type: Column | str) -> Column:
    """Parse the capacity from a pack type, e.g. 160 for ``MKA_160Ah_1P96S``; null if absent."""
    return regexp_extract(pkg_type, r"_([0-9]+)Ah", 1).try_cast("double")


def coded_cell_count(pkg_type: Column | str) -> Column:
    """Parse the number of cells in series from a pack type, e.g. 96 for ``MKA_160Ah_1P96S``.

    Returns 0 if the count is empty and null if it is not numeric.
    """
    count = regexp_extract(substring_index(pkg_type, "P", -1), r"^[^Ss]*", 0)
    return when(count == "", 0).otherwise(protocol_integer(count))


def voltage_flags(
    cells_mv: Column | str, under_mv: Column | int, over_mv: Column | int
) -> Column:
    """Return a frame's distinct under-, over- and normal-voltage flags in order of appearance."""

    def classify_voltage(mv: Column) -> Column:
        alarm_flag = when(mv <= under_mv, UNDER_FLAG).when(mv >= over_mv, OVER_FLAG)
        return alarm_flag.otherwise(NORMAL_FLAG)

    return array_distinct(transform(array_distinct(cells_mv), classify_voltage))


def pack_alarm(cells_mv: Column | str, under_mv: int, over_mv: int) -> Column:
    """Return ``under`` or ``over`` if every cell is at or beyond that threshold, otherwise null."""
    under_alarm = when(forall(cells_mv, lambda mv: mv <= under_mv), "under")
    return under_alarm.when(forall(cells_mv, lambda mv: mv >= over_mv), "over")


def current_band(current_a: Column, width_a: int = 10, top_band: int = 5) -> Column:
    """Bucket a current into load bands: -1 while charging, else 0 to an open-ended ``top_band``."""
    edge_band = when(current_a < 0, -1).when(current_a >= width_a * top_band, top_band)
    return edge_band.otherwise(floor(current_a / width_a)).cast("int")


def current_step_a(current_a: Column, next_current_a: Column) -> Column:
    """Return the absolute change in current, rounded to the sensor resolution of 0.1 A."""
    return F.round(F.abs(next_current_a - current_a), 1)


def is_large_step(step_a: Column, capacity_ah: Column) -> Column:
    """Return true for a step of at least 0.1 C, where the voltage response exceeds the noise."""
    return step_a >= capacity_ah / 10


def all_cells_same_direction(
    cells_mv: Column | str, next_cells_mv: Column | str
) -> Column:
    """Return true if all cell voltages moved in the same direction between consecutive frames."""
    increased = zip_with(cells_mv, next_cells_mv, lambda mv, next_mv: next_mv > mv)
    return array_size(array_distinct(increased)) == 1


def cell_resistances(
    cells_mv: Column | str, next_cells_mv: Column | str, step_a: Column | str
) -> Column:
    """Compute each cell's internal resistance in milliohms by Ohm's law across a current step.

    The result is 0 if the cell's voltage is unchanged, and null if the cell is missing from either
    frame or the step is zero or null.
    """

    def compute_resistance(mv: Column, next_mv: Column) -> Column:
        return try_divide(F.abs(next_mv.cast("double") - mv), step_a)

    return zip_with(cells_mv, next_cells_mv, compute_resistance)
