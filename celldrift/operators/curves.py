"""Convert cell voltage to state of charge (SOC) using each model's open-circuit-voltage curve."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, get, isnotnull, transform, when

from celldrift.functions.lines import VALUE_EPSILON
from celldrift.operators.models import join_by_model

# Sentinel SOC for vehicle models without a curve.
UNKNOWN_SOC = 999.0

# Interpolate linearly between the curve's points and clamp outside its range. ``passed`` is the
# number of points at or below the voltage.
_SOC_BY_MV_SQL = """
    zip_with(
        sequence(first_mv, last_mv),
        transform(sequence(first_mv, last_mv), mv -> size(filter(volts, v -> v <= mv / 1000))),
        (mv, passed) -> CASE passed
            WHEN 0 THEN socs[0]
            WHEN size(socs) THEN socs[passed - 1]
            ELSE least(
                socs[passed],
                socs[passed - 1] + (mv / 1000 - volts[passed - 1])
                    * (socs[passed] - socs[passed - 1]) / (volts[passed] - volts[passed - 1]))
        END)"""


def build_ocv_lookup(ocv_curves: DataFrame) -> DataFrame:
    """Precompute each curve's SOC at every integer mV as ``soc_by_mv``, starting at ``first_mv``.

    Cells report integer millivolts and a curve spans about one volt, so interpolating once per
    model replaces a per-cell search with an array lookup.
    """
    return ocv_curves.selectExpr(
        "*",
        "int(floor(array_min(volts) * 1000) - 1) AS first_mv",
        "int(ceil(array_max(volts) * 1000) + 1) AS last_mv",
    ).selectExpr("declare_type", "first_mv", f"{_SOC_BY_MV_SQL} AS soc_by_mv")


def _cell_socs_expr() -> Column:
    endpoint_index_sql = "CASE WHEN mv < first_mv THEN 1 WHEN mv > first_mv THEN -1 END"
    lookup_sql = "get(soc_by_mv, try_subtract(mv, first_mv))"
    soc_sql = f"coalesce({lookup_sql}, element_at(soc_by_mv, {endpoint_index_sql}))"
    return expr(f"transform(vol_units, mv -> {soc_sql})")


def with_cell_socs(frames: DataFrame, ocv_curves: DataFrame) -> DataFrame:
    """Add ``cell_soc``, in percent, dropping the frames of models without a curve."""
    with_curve = join_by_model(frames, build_ocv_lookup(ocv_curves), "inner")
    return with_curve.select(*frames.columns, _cell_socs_expr().alias("cell_soc"))


def with_cell_socs_or_unknown(frames: DataFrame, ocv_curves: DataFrame) -> DataFrame:
    """Add ``has_curve`` and ``cell_soc``, using ``UNKNOWN_SOC`` for models without a curve."""
    has_curve = isnotnull("first_mv")
    unknown_socs = transform("vol_units", lambda mv: when(mv.isNotNull(), UNKNOWN_SOC))
    return join_by_model(frames, build_ocv_lookup(ocv_curves), "left").select(
        *frames.columns,
        has_curve.alias("has_curve"),
        when(has_curve, _cell_socs_expr()).otherwise(unknown_socs).alias("cell_soc"),
    )


def with_steep_region_socs(
    frames: DataFrame, ocv_curves: DataFrame, min_mv_per_percent: float
) -> DataFrame:
    """Like :func:`with_cell_socs`, but null for cells on a plateau or at either end of the curve."""

    def lookup_soc(mv: Column) -> Column:
        soc_below, soc, soc_above = (
            get("soc_by_mv", mv - col("first_mv") + n) for n in (-1, 0, 1)
        )
        is_steep = (soc_above - soc_below) * min_mv_per_percent <= 2 + VALUE_EPSILON
        return when((soc_below < soc) & (soc < soc_above) & is_steep, soc)

    with_curve = join_by_model(frames, build_ocv_lookup(ocv_curves), "inner")
    return with_curve.select(
        *frames.columns, transform("vol_units", lookup_soc).alias("cell_soc")
    )
