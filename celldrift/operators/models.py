"""Enrich and filter frames using the model tables: chemistry, limits and accepted ranges."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, isnull, struct, when

from celldrift.functions.ranges import count_out_of_range, in_any_range
from celldrift.operators.joins import lookup_join
from celldrift.rules import LFP, NCM


def join_by_model(frames: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
    """Join frames with a lookup table that has one row per ``declare_type``."""
    return lookup_join(frames, lookup_df, "declare_type", how, spread_by="rowkey")


def filter_monitored_models(frames: DataFrame, pack_models: DataFrame) -> DataFrame:
    """Keep the frames of models that the daily jobs monitor."""
    return join_by_model(frames, pack_models.filter("monitored"), "left_semi")


def filter_vehicles_by_chemistry(
    chemistry: str, frames: DataFrame, pack_models: DataFrame
) -> DataFrame:
    """Keep all frames of vehicles that report a model of this chemistry in at least one frame.

    A mislabelled frame still affects repeat and run detection for adjacent frames. Use this
    function rather than :func:`filter_by_chemistry` to filter before those steps.
    """
    models = pack_models.filter(col("chemistry") == chemistry)
    vehicles = join_by_model(frames, models, "left_semi").select("vin").distinct()
    return lookup_join(frames, vehicles, "vin", "left_semi", spread_by="rowkey")


def filter_by_chemistry(frames: DataFrame, chemistry: str) -> DataFrame:
    """Keep the frames of one chemistry. Expects the output of :func:`with_cell_limits`."""
    return frames.filter(col("chemistry") == chemistry)


def with_cell_limits(frames: DataFrame, pack_models: DataFrame) -> DataFrame:
    """Add ``chemistry`` and the fields of its ``CellLimits``. Unknown models use NCM limits."""
    is_lfp = col("chemistry") == "LFP"
    limits = {
        name: when(is_lfp, getattr(LFP, name)).otherwise(ncm_limit)
        for name, ncm_limit in asdict(NCM).items()
    }
    chemistries = pack_models.select("declare_type", "chemistry")
    return join_by_model(frames, chemistries, "left").withColumns(limits)


def with_model_ranges(
    frames: DataFrame, model_ranges: DataFrame, kind: str
) -> DataFrame:
    """Add ``<kind>_ranges``, the model's accepted ranges of that kind; null if it has none."""
    bounds = struct("lo", "hi", "lo_incl", "hi_incl")
    ranges = (
        model_ranges.filter(col("kind") == kind)
        .groupBy("declare_type")
        .agg(collect_list(bounds).alias(f"{kind}_ranges"))
    )
    return join_by_model(frames, ranges, "left")


def is_in_soc_window() -> Column:
    """Check that the reported ``soc`` is in one of the ``soc_ranges``, or the model has none."""
    return isnull("soc_ranges") | in_any_range(col("soc"), "soc_ranges")


def exclude_plateau_frames(frames: DataFrame, model_ranges: DataFrame) -> DataFrame:
    """Keep frames in the model's SOC and voltage ranges, where its curve is steep enough to use."""
    in_soc_range_df = with_model_ranges(frames, model_ranges, "soc").filter(
        is_in_soc_window()
    )
    with_ranges_df = with_model_ranges(in_soc_range_df, model_ranges, "voltage")
    return with_ranges_df.filter(
        count_out_of_range("vol_units", "voltage_ranges") == 0
    ).select(frames.columns)
