"""Daily feature jobs that compute each cell's and probe's deviation from its pack at rest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from celldrift.functions.times import Day
from celldrift.operators import features, rests
from celldrift.operators.curves import with_cell_socs
from celldrift.operators.models import (
    filter_by_chemistry,
    filter_monitored_models,
    filter_vehicles_by_chemistry,
    exclude_plateau_frames,
)
from celldrift.operators.slices import VEHICLE_DAY_KEYS
from celldrift.operators.suspects import with_pt_from_stat_date
from celldrift.rules import NCM, RestRules
from celldrift.sources.schemas import PROBE_COLUMN_COUNT
from celldrift.sources.sinks import ParquetTable, publish_days
from celldrift.sources.storage import resolve_output_folder
from celldrift.sources.tables import filter_load_days, read_table

__all__ = [
    "soc_feature_daily",
    "lfp_soc_feature_daily",
    "soc_deviation_signs",
    "temp_feature_daily",
]

SOC_FEATURE_COLUMNS = (
    *VEHICLE_DAY_KEYS,
    "start_mileage",
    "end_mileage",
    "num",
    "delta_soc",
    "car_type",
)


def load_soc_rest_frames(
    spark: SparkSession,
    data_dir: str,
    load_days: Sequence[Day] | None,
    rules: RestRules,
) -> DataFrame:
    """Load the resting frames used by :func:`soc_feature_daily` and add ``cell_soc``."""
    frames = filter_monitored_models(
        read_table(spark, data_dir, "frames", load_days),
        read_table(spark, data_dir, "pack_models"),
    )
    parked_frames = rests.apply_cell_voltage_checks(
        rests.select_parked_frames(frames, rules), lit(NCM.low_mv), lit(NCM.high_mv)
    )
    settled_frames = rests.select_settled_frames(
        rests.drop_stale_and_implausible(parked_frames), rules, "mileage", "car_type"
    )
    return with_cell_socs(settled_frames, read_table(spark, data_dir, "ocv_curves"))


def new_soc_features(
    spark: SparkSession,
    data_dir: str,
    load_days: Sequence[Day] | None = None,
    rules: RestRules = RestRules(),
) -> DataFrame:
    """Compute the rows of :func:`soc_feature_daily`, including ``pt``, without writing them."""
    soc_frames = load_soc_rest_frames(spark, data_dir, load_days, rules)
    daily_features = features.compute_soc_features(
        soc_frames, (*VEHICLE_DAY_KEYS, "car_type")
    )
    return with_pt_from_stat_date(daily_features.select(*SOC_FEATURE_COLUMNS))


def soc_feature_daily(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_days: Sequence[Day] | None = None,
    min_cells: int = RestRules.min_cells,
    min_probes: int = RestRules.min_probes,
) -> DataFrame:
    """Compute each cell's mean state-of-charge deviation per vehicle and day.

    Uses the rest periods of monitored models. Writes ``soc_features``, partitioned by day and car
    type; a rerun overwrites only the partitions that it produces.
    """
    daily_features = new_soc_features(
        spark, data_dir, load_days, RestRules(min_cells, min_probes)
    )
    path = f"{resolve_output_folder(spark, output_dir)}/soc_features"
    table = ParquetTable.like(daily_features, path, "pt", "car_type")
    table.replace_partitions(daily_features)
    return filter_load_days(table.read(), load_days).drop("pt")


def lfp_soc_feature_daily(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_days: Sequence[Day] | None = None,
    rules: RestRules = RestRules(),
) -> DataFrame:
    """Compute daily state-of-charge deviations for LFP packs and write ``lfp_soc_features``.

    On the plateaus of an LFP curve one millivolt corresponds to several percent of charge, so
    frames on a plateau are excluded.
    """
    frames = read_table(spark, data_dir, "frames", load_days)
    models = read_table(spark, data_dir, "pack_models")
    valid_frames = rests.select_valid_parked_frames(
        filter_vehicles_by_chemistry("LFP", frames, models), models, rules
    )
    off_plateau_frames = exclude_plateau_frames(
        filter_by_chemistry(
            rests.select_settled_frames(
                valid_frames, rules, "mileage", "chemistry", "soc"
            ),
            "LFP",
        ),
        read_table(spark, data_dir, "model_ranges"),
    )
    daily_features = features.compute_soc_features(
        with_cell_socs(off_plateau_frames, read_table(spark, data_dir, "ocv_curves"))
    )
    path = f"{resolve_output_folder(spark, output_dir)}/lfp_soc_features"
    return publish_days(
        with_pt_from_stat_date(daily_features), path, frames, load_days
    ).drop("pt")


def soc_deviation_signs(
    spark: SparkSession, data_dir: str, rules: RestRules = RestRules()
) -> DataFrame:
    """Count how often each cell's resting state of charge is below, at or above its pack median.

    The daily feature is unsigned, so it cannot distinguish a self-discharging cell from one with
    a higher state of charge.
    """
    valid_frames = rests.select_valid_parked_frames(
        read_table(spark, data_dir, "frames"),
        read_table(spark, data_dir, "pack_models"),
        rules,
    )
    soc_frames = with_cell_socs(
        rests.select_settled_frames(valid_frames, rules),
        read_table(spark, data_dir, "ocv_curves"),
    )
    return features.count_soc_deviation_signs(soc_frames)


def new_temp_features(
    spark: SparkSession,
    data_dir: str,
    load_days: Sequence[Day] | None = None,
    rules: RestRules = RestRules(),
    probe_columns: int = PROBE_COLUMN_COUNT,
    all_probes: bool = False,
) -> DataFrame:
    """Compute the rows of :func:`temp_feature_daily`, including ``pt``, without writing them."""
    parked_frames = rests.select_parked_raw_frames(
        read_table(spark, data_dir, "raw_frames", load_days), rules
    )
    resting_frames = rests.drop_stale_and_implausible(parked_frames)
    return with_pt_from_stat_date(
        features.compute_temperature_features(resting_frames, probe_columns, all_probes)
    )


def temp_feature_daily(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_days: Sequence[Day] | None = None,
    probe_columns: int = PROBE_COLUMN_COUNT,
    min_cells: int = RestRules.min_cells,
    min_probes: int = RestRules.min_probes,
) -> DataFrame:
    """Compute each probe's signed mean temperature deviation per vehicle and day.

    Uses the raw frames of parked vehicles and overwrites the load-day partitions of
    ``temp_features``.
    """
    rules = RestRules(min_cells, min_probes)
    daily_features = new_temp_features(spark, data_dir, load_days, rules, probe_columns)
    path = f"{resolve_output_folder(spark, output_dir)}/temp_features"
    raw_frames = read_table(spark, data_dir, "raw_frames", load_days)
    return publish_days(daily_features, path, raw_frames, load_days).drop("pt")
