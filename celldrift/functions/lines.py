"""Least-squares trend lines over days, and threshold-crossing forecasts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    lit,
    named_struct,
    regr_avgx,
    regr_slope,
    when,
)

# Floating-point sums depend on row order. Ignoring differences below these tolerances keeps
# results that fall exactly on a threshold deterministic across runs.
SLOPE_EPSILON = 1e-12
VALUE_EPSILON = 1e-9


def snap_to_zero(value: Column, epsilon: float = VALUE_EPSILON) -> Column:
    """Return 0 if the absolute value is below ``epsilon``, otherwise the value unchanged."""
    return when(F.abs(value) < epsilon, 0.0).otherwise(value)


def fit_line(day: Column | str, value: Column | str) -> Column:
    """Aggregate to a least-squares ``(slope, intercept)`` struct. A single point has slope 0."""
    slope = coalesce(regr_slope(value, day), lit(0.0))
    intercept = avg(value) - slope * regr_avgx(value, day)
    return named_struct(lit("slope"), slope, lit("intercept"), intercept)


def first_day_reaching(
    line: Column, limit: float, first_day: Column, last_day: Column
) -> Column:
    """Return the first integer day in [first_day, last_day] when the line is at least ``limit``."""
    slope = line["slope"]
    gap_to_limit = (limit - VALUE_EPSILON) - (line["intercept"] + slope * first_day)
    crosses_in_range = gap_to_limit <= slope * (last_day - first_day)
    day = when(gap_to_limit <= 0, first_day)
    return day.when(crosses_in_range, first_day + ceil(gap_to_limit / slope)).cast(
        "int"
    )
