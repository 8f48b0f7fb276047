"""Conversions from telematics protocol units to engineering units."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when

# The protocol adds this offset so that negative (charging) currents can be sent unsigned.
CURRENT_OFFSET_A = 1000


def protocol_integer(text: Column) -> Column:
    """Parse one to nine digits as an integer; null for sentinels such as ``FFFF`` or ``NULL``."""
    return when(text.rlike(r"^[0-9]{1,9}\z"), text.try_cast("int"))


def from_tenths(raw: Column) -> Column:
    """Convert a raw value in tenths to pack voltage in V or mileage in km."""
    return raw / 10


def to_amperes(raw: Column) -> Column:
    """Convert a raw pack current to amperes, positive for discharge."""
    return from_tenths(raw) - CURRENT_OFFSET_A


def to_volts(millivolts: Column) -> Column:
    """Convert a cell voltage from millivolts to volts."""
    return millivolts / 1000
