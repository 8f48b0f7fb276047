"""Frame-level cell voltage jobs: state-of-charge lookup, range checks and voltage spread."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    avg,
    col,
    count,
    isnotnull,
    posexplode_outer,
    when,
)

from celldrift.functions import arrays
from celldrift.functions.packs import current_band
from celldrift.functions.ranges import count_out_of_range, lowest_range_start
from celldrift.operators.curves import with_cell_socs_or_unknown
from celldrift.operators.dedup import deduplicate_frames
from celldrift.operators.models import is_in_soc_window, with_model_ranges
from celldrift.operators.quantiles import compute_histogram_quantiles
from celldrift.rules import ANY_CELL_RANGE_MV, PROBE_OFFSET, PROBE_RANGE
from celldrift.sources.tables import read_table

__all__ = [
    "curve_lookup",
    "soc_range_filter",
    "vol_range_filter",
    "current_band_profile",
    "approx_cell_voltage_quantiles",
]

TAIL_QUANTILES = {"p001": 0.001, "p01": 0.01, "p50": 0.5, "p99": 0.99, "p999": 0.999}


def curve_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each frame's cell voltages to state of charge using its model's OCV curve.

    Frames of models without a curve are kept, with ``has_curve`` false and 999 for each cell.
    """
    frames = read_table(spark, data_dir, "frames").filter(
        isnotnull(array_max("vol_units"))
    )
    cell_soc_df = with_cell_socs_or_unknown(
        deduplicate_frames(frames), read_table(spark, data_dir, "ocv_curves")
    )
    median_soc = arrays.median("cell_soc").alias("median_soc")
    return cell_soc_df.select("rowkey", "vin", "has_curve", "cell_soc", median_soc)


def soc_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep frames whose reported SOC falls in a window where their model's OCV curve is steep.

    ``window_lo`` is the lower bound of the matching window. Models without windows keep all frames.
    """
    frames = with_model_ranges(
        read_table(spark, data_dir, "frames"),
        read_table(spark, data_dir, "model_ranges"),
        "soc",
    )
    window_lo = lowest_range_start(col("soc"), "soc_ranges").alias("window_lo")
    in_window_df = frames.filter(is_in_soc_window())
    return in_window_df.select(
        "rowkey", "vin", "declare_type", "soc", window_lo
    ).distinct()


def vol_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cells in each frame that are outside its model's usable voltage bands.

    A frame is ``usable`` if the count is zero. The count is always zero for models without bands.
    """
    frames = read_table(spark, data_dir, "frames").filter(isnotnull("vol_units"))
    frames_with_ranges = with_model_ranges(
        frames, read_table(spark, data_dir, "model_ranges"), "voltage"
    )
    counts_df = frames_with_ranges.select(
        "rowkey",
        "vin",
        "declare_type",
        isnotnull("voltage_ranges").alias("has_bands"),
        count_out_of_range("vol_units", "voltage_ranges").alias("cells_outside"),
    )
    return counts_df.distinct().withColumn("usable", col("cells_outside") == 0)


def current_band_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each vehicle's cell voltage spread and pack temperature by 10 A current band.

    A spread that increases with current indicates a high-resistance cell.
    """
    cells_in_range = arrays.all_between("vol_units", *ANY_CELL_RANGE_MV)
    probes_in_range = arrays.all_between("temp_units", *PROBE_RANGE)
    frames = read_table(spark, data_dir, "frames").filter(isnotnull("total_current"))
    metrics_df = frames.select(
        "rowkey",
        "vin",
        current_band(col("total_current")).alias("band"),
        when(cells_in_range, arrays.value_range("vol_units")).alias("spread_mv"),
        when(probes_in_range, arrays.whole_median("temp_units") - PROBE_OFFSET).alias(
            "temp_c"
        ),
    )
    return (
        metrics_df.distinct()
        .groupBy("vin", "band")
        .agg(
            count("*").alias("frame_count"),
            avg("spread_mv").alias("mean_spread_mv"),
            avg("temp_c").alias("mean_temp_c"),
        )
    )


def approx_cell_voltage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantiles of cell deviation from the pack median, per model and charging status.

    The tail quantiles are used to tune alarm thresholds. Deviations are multiples of 0.5 mV within
    a fixed range, so their histogram is small and the quantiles are exact.
    """
    frames = read_table(spark, data_dir, "frames")
    valid_frames = deduplicate_frames(
        frames.filter(arrays.all_between("vol_units", *ANY_CELL_RANGE_MV))
    )
    # A pack has few distinct voltages, so keep only the last occurrence of each, with its count.
    readings = (
        valid_frames.withColumn("ordered", arrays.sort_non_null("vol_units"))
        .withColumn("median_mv", arrays.middle("ordered"))
        .select("*", posexplode_outer("ordered").alias("index", "mv"))
        .filter("NOT mv <=> get(ordered, index + 1)")
        .selectExpr(
            "*",
            "mv - median_mv AS reading",
            "index + 2 - array_position(ordered, mv) AS count",
        )
    )
    group_keys = ["declare_type", "charging_status"]
    return compute_histogram_quantiles(
        readings, group_keys, "reading", TAIL_QUANTILES
    ).withColumnsRenamed({"total": "readings", "least": "min_mv", "greatest": "max_mv"})
