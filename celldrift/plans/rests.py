"""Jobs on rest periods, when cells are near open-circuit voltage, and the trips between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    collect_list,
    inline,
    posexplode_outer,
    sort_array,
    struct,
)

from celldrift.functions import arrays
from celldrift.operators import rests
from celldrift.operators.curves import with_cell_socs, with_steep_region_socs
from celldrift.operators.fitting import fit_ocv_curves
from celldrift.operators.trips import (
    estimate_relative_capacities,
    build_trips,
    with_amp_hours,
    with_end_socs,
)
from celldrift.rules import CapacityRules, RestRules
from celldrift.sources.sinks import ParquetTable
from celldrift.sources.storage import checkpoint, resolve_output_folder
from celldrift.sources.tables import read_table

__all__ = [
    "pseudo_static_frames",
    "static_segments",
    "amp_hours_between_rests",
    "soc_shift",
    "cell_capacity",
    "ocv_curve_fit",
]

REST_KEYS = ("vin", "stat_date", "rest_no")


def _load_valid_parked_frames(
    spark: SparkSession, data_dir: str, rules: RestRules
) -> DataFrame:
    return rests.select_valid_parked_frames(
        read_table(spark, data_dir, "frames"),
        read_table(spark, data_dir, "pack_models"),
        rules,
    )


def _load_trips(
    spark: SparkSession, data_dir: str, rules: RestRules, *more: str
) -> DataFrame:
    return build_trips(
        rests.build_rest_periods(
            _load_valid_parked_frames(spark, data_dir, rules), rules, *more
        )
    )


def _load_trips_with_amp_hours(
    spark: SparkSession, data_dir: str, rules: RestRules, *more: str
) -> DataFrame:
    frames, models = (
        read_table(spark, data_dir, name) for name in ("frames", "pack_models")
    )
    return with_amp_hours(_load_trips(spark, data_dir, rules, *more), frames, models)


def pseudo_static_frames(
    spark: SparkSession, data_dir: str, rules: RestRules = RestRules()
) -> DataFrame:
    """Return the clean frames of parked vehicles, with their median cell voltage and spread."""
    voltage_stats = {
        "median_mv": arrays.median("vol_units"),
        "spread_mv": arrays.value_range("vol_units").try_cast("int"),
    }
    parked_frames = rests.select_parked_frames(
        read_table(spark, data_dir, "frames"), rules
    ).withColumns(voltage_stats)
    return rests.drop_stale_and_implausible(parked_frames).select(
        "rowkey", "vin", "declare_type", "stat_date", "epoch_s", *voltage_stats
    )


def static_segments(
    spark: SparkSession, data_dir: str, rules: RestRules = RestRules()
) -> DataFrame:
    """Find rest periods: contiguous runs of valid parked frames that last over 30 seconds."""
    periods = rests.build_rest_periods(
        _load_valid_parked_frames(spark, data_dir, rules), rules
    )
    return periods.select(
        *REST_KEYS, "first_rowkey", "last_rowkey", "frame_count", "duration_s"
    )


def amp_hours_between_rests(
    spark: SparkSession, data_dir: str, rules: RestRules = RestRules()
) -> DataFrame:
    """Integrate the current between consecutive rest periods of a day; discharge is positive.

    ``longest_gap_s`` indicates how reliable the result is, as current is forward-filled over gaps.
    """
    trips = _load_trips_with_amp_hours(spark, data_dir, rules)
    return trips.select(
        *REST_KEYS, "amp_hours", "span_s", "longest_gap_s", "capacity_share"
    )


def soc_shift(
    spark: SparkSession, data_dir: str, rules: RestRules = RestRules()
) -> DataFrame:
    """Compare each cell's coulomb-counted SOC with the SOC measured at the next rest period.

    A cell that has lost capacity deviates further from ``carried_soc`` than the other cells.
    """
    curves = read_table(spark, data_dir, "ocv_curves")
    trips = _load_trips_with_amp_hours(spark, data_dir, rules, "vol_units")
    trips = with_end_socs(trips, lambda frames: with_cell_socs(frames, curves))
    return (
        trips.select("*", posexplode_outer("start_socs").alias("index", "start_soc"))
        .filter("index < size(end_socs)")
        .selectExpr(
            *REST_KEYS,
            "index + 1 AS cell",
            "start_soc",
            "start_soc - 100 * capacity_share AS carried_soc",
            "end_socs[index] AS measured_soc",
        )
    )


def cell_capacity(
    spark: SparkSession,
    data_dir: str,
    capacity_rules: CapacityRules = CapacityRules(),
    rules: RestRules = RestRules(),
) -> DataFrame:
    """Estimate each cell's capacity relative to its pack's, from its SOC change over trips.

    Cells in series pass the same charge, so a cell whose SOC changes more than its pack's has less
    capacity. This distinguishes a degraded cell from one that is only imbalanced, and needs no
    current sensor. Readings on a plateau or at either end of the OCV curve are excluded. Returns
    one row per cell of each vehicle with a trip. ``status`` is ``estimated``,
    ``too_little_evidence`` or ``inconsistent``; ``relative_capacity`` is set only for ``estimated``.
    """
    curves = read_table(spark, data_dir, "ocv_curves")
    min_slope = capacity_rules.min_mv_per_percent
    trips = _load_trips(spark, data_dir, rules, "vol_units")
    trips = with_end_socs(
        trips, lambda frames: with_steep_region_socs(frames, curves, min_slope)
    )
    return estimate_relative_capacities(trips, capacity_rules)


def ocv_curve_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: RestRules = RestRules(),
) -> DataFrame:
    """Fit an OCV-to-SOC curve for each model, calibrated or not, from its rest periods.

    Upserts one row per model into the ``learned_curves`` table and returns one row per curve point.
    """
    settled_frames = rests.select_settled_frames(
        _load_valid_parked_frames(spark, data_dir, rules), rules, "soc"
    )
    points = fit_ocv_curves(settled_frames)
    point_struct = struct("median_mv", "frame_count", "mean_soc", "fitted_soc")
    curves = points.groupBy("declare_type").agg(
        sort_array(collect_list(point_struct)).alias("points")
    )
    table = ParquetTable.like(
        curves, f"{resolve_output_folder(spark, output_dir)}/learned_curves"
    )
    table.upsert(checkpoint(curves), ["declare_type"])
    return table.read().select("declare_type", inline("points"))
