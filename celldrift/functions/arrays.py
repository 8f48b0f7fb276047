"""Validation checks and statistics for per-cell and per-probe array columns.

Spark interprets lambdas element by element but generates code for built-ins such as ``array_min``.
The checks therefore use built-ins for full scans, and lambdas only where they short-circuit on
typical frames.

The checks take column names and are written as SQL, which needs a single JVM call rather than
several per expression node.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    array_position,
    array_size,
    coalesce,
    expr,
    get,
    greatest,
    inline_outer,
    lit,
    shiftright,
    sort_array,
    transform,
)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it repeatedly."""
    return get(transform(array(value), lambda x: func(x)), 0)


def with_optimizer_barrier(struct_col: Column) -> Column:
    """Expand a struct into columns that are evaluated only once per row.

    Predicate pushdown inlines a projected expression into every filter on it, which is expensive
    for parsing or array scans. Spark does not push these filters past a generator.
    """
    return inline_outer(array(struct_col))


def no_nulls_sql(values: str) -> str:
    """Return the SQL expression for :func:`has_no_nulls`."""
    # Fast path: array_contains is false only if it finds no match and no null, and zeros are rare.
    fallback_sql = f"forall({values}, element -> element IS NOT NULL) IS TRUE"
    return f"if(NOT array_contains({values}, 0), true, {fallback_sql})"


def has_no_nulls(values: str) -> Column:
    """Return true for a non-null numeric array with no null elements."""
    return expr(no_nulls_sql(values))


def all_between(values: str, low: Column | float, high: Column | float) -> Column:
    """Return true if every element is in [low, high]. An empty array passes; any null fails."""
    in_range = (array_min(values) >= low) & (array_max(values) <= high)
    return coalesce(in_range, lit(True)) & has_no_nulls(values)


def has_expected_length(values: str, length_col: str) -> Column:
    """Return true if the array length equals the value in ``length_col``."""
    return expr(f"array_size({values}) = {length_col}")


def is_non_constant(values: str) -> Column:
    """Return true if any element differs from the first."""
    return expr(f"exists({values}, element -> element != get({values}, 0))")


def is_non_constant_after_first(values: str) -> Column:
    """Like :func:`is_non_constant`, but ignore the first element."""
    tail_sql = f"slice({values}, 2, array_size({values}))"
    return expr(f"exists({tail_sql}, element -> element != get({values}, 1))")


def value_range(values: Column | str) -> Column:
    """Return the maximum element minus the minimum element."""
    return array_max(values).cast("double") - array_min(values)


def sort_non_null(values: Column | str) -> Column:
    """Drop nulls and sort ascending. Spark sorts null-free arrays without boxing."""
    return sort_array(array_compact(values))


def middle(ordered: Column | str) -> Column:
    """Return a sorted array's median as a double, averaging the middle pair for even lengths."""
    size = array_size(ordered)
    lower = get(ordered, shiftright(size - 1, 1))
    upper = get(ordered, shiftright(size, 1))
    return (lower.cast("double") + upper) / 2


def median(values: Column | str) -> Column:
    """Return the median of the non-null elements."""
    return evaluate_once(sort_non_null(values), middle)


def whole_median(values: Column | str) -> Column:
    """Return the median of an integer array, truncated towards zero."""
    return median(values).cast("int")


def subtract_scalar(values: Column | str, scalar: Column) -> Column:
    """Subtract ``scalar`` from every element."""
    return evaluate_once(
        scalar, lambda offset: transform(values, lambda value: value - offset)
    )


def deviations_from_median(values: Column | str) -> Column:
    """Subtract the array's median from every element."""
    return subtract_scalar(values, median(values))


def abs_values(values: Column | str) -> Column:
    """Return the absolute value of every element."""
    return transform(values, lambda value: F.abs(value))


def max_abs(values: Column | str) -> Column:
    """Return the maximum absolute value, ignoring nulls."""
    return greatest(F.abs(array_max(values)), F.abs(array_min(values)))


def argmax_position(values: Column | str) -> Column:
    """Return the 1-based position of the first maximum, or null if there are no non-null values."""
    return array_position(values, array_max(values)).cast("int")


def element_columns_sql(values: str, prefix: str, count: int) -> list[str]:
    """Return SQL selecting the first ``count`` elements as ``<prefix>1`` onwards, null-padded."""
    return [f"get({values}, {i}) AS {prefix}{i + 1}" for i in range(count)]
