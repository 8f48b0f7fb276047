"""Incremental per-cell trends, stored as running sums so new days need no rescan of the history.

Each value is smoothed with its neighbours, so it is *finalized* only once the next value arrives.
A cell's state holds the regression sums of its finalized values, and its last two values as
``tail``. Days and values are offsets from the cell's first point, which keeps the sums small, and
exact for a cell whose value is constant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    concat,
    expr,
    get,
    size,
)

from celldrift.operators.all_cells import collect_cell_series, project_cell_trends
from celldrift.operators.series import CELL_KEYS
from celldrift.rules import DriftRules

_POINT_TYPE = "struct<stat_date: date, value: double>"
STATE_SCHEMA = f"""
    vin string, cell int, first {_POINT_TYPE}, tail array<{_POINT_TYPE}>,
    sums struct<n: double, x: double, xx: double, y: double, xy: double>"""

# One point's contribution to each sum; ``{0}`` is the prefix of its coordinate columns.
_SUM_TERMS = {
    "n": "1D",
    "x": "{0}_x",
    "xx": "{0}_x * {0}_x",
    "y": "{0}_y",
    "xy": "{0}_x * {0}_y",
}

# Each sum after translating all of its points by ``dx`` and ``dy``.
_SHIFTED_SUMS = {
    "n": "n",
    "x": "x + n * dx",
    "xx": "xx + (2 * x + n * dx) * dx",
    "y": "y + n * dy",
    "xy": "xy + x * dy + (y + n * dy) * dx",
}


def _smoothed_coordinates(
    prefix: str, points: str, index: str, first: str = "first"
) -> dict[str, Column]:
    """Return ``<prefix>_x`` and ``<prefix>_y`` for a point, with y smoothed by a moving average."""
    window_terms = (
        f"zeroifnull(get({points}, {index} + {k}).value - {first}.value)"
        for k in (-1, 0, 1)
    )
    count = f"least({index} + 1, size({points}) - 1) - greatest({index} - 1, 0) + 1"
    x = f"double(datediff(get({points}, {index}).stat_date, {first}.stat_date))"
    return {
        f"{prefix}_x": expr(x),
        f"{prefix}_y": expr(f"({' + '.join(window_terms)}) / ({count})"),
    }


def _last_two_sql(points: str) -> str:
    return f"slice({points}, greatest(size({points}) - 1, 1), 2)"


def _summarize_segments(days: DataFrame) -> DataFrame:
    """Return each cell's two ``opening`` and two ``closing`` points and its interior-point sums.

    The sums are relative to the first point. They exclude the first and last points, which may
    have neighbours outside ``days``. They are aggregated over exploded rows because Spark
    generates code for row aggregates but not for higher-order functions.
    """

    def aggregate_point_pair(name: str) -> Column:
        # Aggregate field by field, because aggregating structs forces a sort-based aggregate.
        point_template = (
            "struct(first({0}.stat_date) AS stat_date, first({0}.value) AS value)"
        )
        points_sql = ", ".join(
            point_template.format(f"get({name}, {index})") for index in (0, 1)
        )
        return expr(f"slice(array({points_sql}), 1, int(count(*))) AS {name}")

    sums = (
        expr(f"sum(if(is_inner, {term.format('point')}, 0D)) AS {name}")
        for name, term in _SUM_TERMS.items()
    )
    return (
        collect_cell_series(days)
        .selectExpr(
            "*",
            "slice(points, 1, 2) AS opening",
            f"{_last_two_sql('points')} AS closing",
        )
        .selectExpr("*", "posexplode_outer(points) AS (index, point)")
        .withColumns(_smoothed_coordinates("point", "points", "index", "points[0]"))
        .withColumn("is_inner", expr("index > 0 AND index < size(points) - 1"))
        .groupBy(*CELL_KEYS)
        .agg(aggregate_point_pair("opening"), aggregate_point_pair("closing"), *sums)
    )


def get_last_state_days(states: DataFrame) -> DataFrame:
    """Return the latest date in each vehicle's states as ``last_day``."""
    return states.groupBy("vin").agg(
        F.max(array_max("tail.stat_date")).alias("last_day")
    )


def advanced_states(states: DataFrame, new_days: DataFrame) -> DataFrame:
    """Update the states with new history rows, which must all be after their vehicle's last day."""
    previous_tail, opening, closing = (
        coalesce(name, array()) for name in ("tail", "opening", "closing")
    )
    cells = (
        states.join(_summarize_segments(new_days), list(CELL_KEYS), "full")
        .withColumns(
            {
                "first": coalesce("first", get("opening", 0)),
                "known": size(previous_tail),
            }
        )
        .withColumns(
            {
                "seam": concat(previous_tail, opening),
                "ends": concat(previous_tail, closing),
            }
        )
        .withColumns(
            _smoothed_coordinates("old", "seam", "known - 1")
            | _smoothed_coordinates("new", "seam", "known")
        )
        .withColumns({"dx": col("new_x"), "dy": expr("opening[0].value - first.value")})
    )
    # The last old point and the first new point are each finalized only if another point follows.
    sums = ", ".join(
        f"""nvl2(sums, sums.{name}, 0D)
            + if(known > 0 AND size(seam) > known, {term.format("old")}, 0D)
            + if(size(seam) > known + 1, {term.format("new")}, 0D)
            + if(n > 0, {_SHIFTED_SUMS[name]}, 0D) AS {name}"""
        for name, term in _SUM_TERMS.items()
    )
    tail = f"{_last_two_sql('ends')} AS tail"
    return cells.selectExpr(*CELL_KEYS, "first", tail, f"struct({sums}) AS sums")


def compute_trends_from_states(states: DataFrame, rules: DriftRules) -> DataFrame:
    """Compute :func:`~celldrift.operators.all_cells.all_cell_trends` using only the states."""
    total_sums = (
        f"sums.{name} + {term.format('last')} AS {name}"
        for name, term in _SUM_TERMS.items()
    )
    trend_lines = (
        states.withColumns(_smoothed_coordinates("last", "tail", "size(tail) - 1"))
        .selectExpr(
            *CELL_KEYS,
            "first",
            "tail",
            f"inline(array(struct({', '.join(total_sums)})))",
        )
        .withColumn(
            "slope", expr("zeroifnull(try_divide(n * xy - x * y, n * xx - x * x))")
        )
        .selectExpr(
            *CELL_KEYS,
            "first.stat_date AS origin",
            "bigint(n) AS point_count",
            "datediff(array_max(tail.stat_date), first.stat_date) AS last_day",
            "struct(slope, first.value + (y - slope * x) / n AS intercept) AS line",
        )
    )
    return project_cell_trends(trend_lines, rules)
