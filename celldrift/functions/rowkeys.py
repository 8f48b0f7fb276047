"""Row key encoding: the reversed uppercase VIN followed by the epoch seconds in base 36."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, conv, reverse, upper, when

VIN_LENGTH = 17

# Epoch seconds take six base-36 digits from late 1971 to the end of 2038.
TIME_DIGITS = 6


def vehicle_prefix(vin: Column | str) -> Column:
    """Return the prefix shared by all of a vehicle's row keys."""
    return reverse(upper(vin))


def time_suffix(epoch_s: Column) -> Column:
    """Return the row key suffix for an epoch second; null before 1970, which keys cannot encode."""
    return when(epoch_s >= 0, conv(epoch_s.cast("string"), 10, 36))


def rowkey(vin: Column | str, epoch_s: Column) -> Column:
    """Build the row key for a vehicle's frame at the given epoch second."""
    return concat(vehicle_prefix(vin), time_suffix(epoch_s))
