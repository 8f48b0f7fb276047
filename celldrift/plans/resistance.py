"""Internal resistance jobs: derive each cell's deviation from its pack from row store records."""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    coalesce,
    col,
    collect_set,
    expr,
    isnotnull,
    lit,
    min_by,
    negative,
    posexplode,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from celldrift.functions.arrays import argmax_position
from celldrift.functions.lines import VALUE_EPSILON
from celldrift.functions.times import Day, as_date, as_partition
from celldrift.operators import resistance
from celldrift.operators.joins import lookup_join
from celldrift.operators.rowscan import select_records
from celldrift.operators.slices import VEHICLE_DAY_KEYS
from celldrift.operators.steps import detect_current_steps
from celldrift.operators.suspects import (
    with_pt_from_stat_date,
    get_suspect_history,
    with_soc_peak,
)
from celldrift.rules import StepRules, SuspectRule
from celldrift.sources.exports import (
    append_csv,
    resolve_cell_column_count,
    with_cell_columns,
    write_csv,
)
from celldrift.sources.layout import VIN_BUCKETS
from celldrift.sources.records import decode_frames
from celldrift.sources.sinks import ParquetTable, publish_run
from celldrift.sources.storage import checkpoint, resolve_output_folder
from celldrift.sources.tables import (
    SENTINEL_DATE,
    read_vehicle_info,
    read_table,
    table_folder,
)
from celldrift.stores.clean_frames import CleanFrames
from celldrift.stores.deliveries import IncrementalExport
from celldrift.stores.row_store import RowStore

__all__ = [
    "current_step_frames",
    "resistance_day_coverage",
    "internal_resistance",
    "resistance_feature_daily",
    "resistance_feature_update",
    "resistance_feature_same_sign",
    "approx_resistance_medians",
    "resistance_car_filter",
    "weak_cell_evidence",
]

SAME_SIGN_RULES = StepRules(qualify_by="run_frames", same_sign=True)

# Limits in milliohms: 20% and 40% of a typical cell's resistance of 0.5.
RESISTANCE_SUSPECT_RULE = SuspectRule(warn_limit=0.1, peak_limit=0.2)

# Row store dates come from the vehicles' own clocks, so a date is confirmed only once this fraction
# of the vehicles, and at least two, have data on or after it.
MIN_CONFIRMING_VEHICLE_SHARE = 0.01


def _join_rated_capacity(frames: DataFrame, data_dir: str) -> DataFrame:
    vehicles = resistance.get_vehicles_with_capacity(
        read_vehicle_info(frames.sparkSession, data_dir)
    )
    return lookup_join(frames, vehicles, "vin", spread_by="rowkey")


def _prepare_frames(
    spark: SparkSession, data_dir: str, records: DataFrame | None = None
) -> DataFrame:
    if records is None:
        records = read_table(spark, data_dir, "frame_records")
    return _join_rated_capacity(
        resistance.clean_frames(decode_frames(records)), data_dir
    )


def _load_resistance_frames(
    spark: SparkSession,
    data_dir: str,
    rules: StepRules,
    frames: DataFrame | None = None,
) -> DataFrame:
    steps = detect_current_steps(
        _prepare_frames(spark, data_dir) if frames is None else frames, rules.gap_s
    )
    return resistance.build_resistance_frames(
        steps, read_table(spark, data_dir, "model_ranges"), rules
    )


def current_step_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the clean frames followed by a current step of at least 10% of the pack's capacity."""
    return detect_current_steps(
        _prepare_frames(spark, data_dir).drop("vol_units")
    ).select(
        "rowkey", "vin", "stat_date", "epoch_s", "next_rowkey", "step_a", "capacity_ah"
    )


def resistance_day_coverage(
    spark: SparkSession, data_dir: str, rules: StepRules = StepRules()
) -> DataFrame:
    """Report which vehicle-days have enough current steps, by break count and usable frame count."""
    steps = detect_current_steps(
        _prepare_frames(spark, data_dir).drop("vol_units"), rules.gap_s
    )
    return resistance.compute_day_coverage(steps, rules)


def internal_resistance(
    spark: SparkSession, data_dir: str, rules: StepRules = StepRules()
) -> DataFrame:
    """Estimate every cell's resistance, in milliohms, at each usable step of a qualifying day.

    ``in_range`` indicates whether the pack's median is plausible for the vehicle's model.
    """
    return _load_resistance_frames(spark, data_dir, rules).select(
        "rowkey", "vin", "stat_date", "resistance", "median_res", "in_range"
    )


def resistance_feature_daily(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    vins: Sequence[str] | None = None,
    start_time: str | None = None,
    stop_time: str | None = None,
    cell_columns: int | None = None,
    rules: StepRules = StepRules(),
    store_dir: str | None = None,
) -> DataFrame:
    """Compute each cell's median resistance deviation per vehicle and day, and export it as CSV.

    Records are filtered by row key, from ``start_time`` (inclusive) to ``stop_time`` (exclusive),
    and are read from the indexed row store in ``store_dir`` if one is given. Files are appended to
    ``resistance_features_csv`` with the columns ``U1`` to ``U<cell_columns>``, which defaults to
    the maximum cell count of a measured pack. The first run fixes the column count for the folder;
    packs with fewer cells are padded, and a pack with more cells raises an error.
    """
    if store_dir:
        selected_records = RowStore.open(spark, store_dir).read(
            vins, start_time, stop_time
        )
    else:
        records = read_table(spark, data_dir, "frame_records")
        selected_records = select_records(records, vins, start_time, stop_time)
    resistance_frames = _load_resistance_frames(
        spark, data_dir, rules, _prepare_frames(spark, data_dir, selected_records)
    )
    daily_features = checkpoint(
        resistance.compute_resistance_features(resistance_frames)
    )
    folder = f"{resolve_output_folder(spark, output_dir)}/resistance_features_csv"
    column_count = resolve_cell_column_count(
        daily_features, "delta_res", folder, cell_columns, rules.max_cells
    )
    append_csv(with_cell_columns(daily_features, "delta_res", column_count), folder)
    return daily_features


def resistance_feature_same_sign(
    spark: SparkSession, data_dir: str, rules: StepRules = SAME_SIGN_RULES
) -> DataFrame:
    """Compute daily resistance medians per cell from steps whose voltage deltas all share a sign.

    A day qualifies by usable step count rather than break count, so steady driving is included.
    """
    return resistance.compute_daily_cell_medians(
        _load_resistance_frames(spark, data_dir, rules)
    )


def approx_resistance_medians(
    spark: SparkSession,
    data_dir: str,
    accuracy: int = 1000,
    rules: StepRules = StepRules(),
) -> DataFrame:
    """Approximate each cell's median resistance deviation over all its steps, in bounded memory."""
    return resistance.compute_approx_cell_medians(
        _load_resistance_frames(spark, data_dir, rules), accuracy
    )


def get_last_confirmed_day(days: DataFrame) -> date:
    """Return the latest date reached by enough vehicles, so that a faulty clock cannot advance it."""
    last_day_counts = (
        days.groupBy("vin").agg(F.max("stat_date").alias("day")).groupBy("day").count()
    )
    newest_first = sorted(last_day_counts.collect(), reverse=True)
    vehicle_count = sum(count for _, count in newest_first)
    quorum = min(
        vehicle_count, max(2, math.ceil(MIN_CONFIRMING_VEHICLE_SHARE * vehicle_count))
    )
    cumulative_counts = itertools.accumulate(count for _, count in newest_first)
    return next(
        (
            day
            for (day, _), total in zip(newest_first, cumulative_counts)
            if total >= quorum
        ),
        SENTINEL_DATE,
    )


def _compute_day_input_hashes(
    store: CleanFrames, data_dir: str, rules: StepRules
) -> DataFrame:
    """Hash all inputs to each vehicle-day's features into the ``origin`` column."""
    vehicles = resistance.get_vehicles_with_capacity(
        read_vehicle_info(store.spark, data_dir)
    )
    ranges = read_table(store.spark, data_dir, "model_ranges").filter(
        "kind = 'resistance'"
    )
    bounds = sort_array(collect_set(struct("lo", "hi", "lo_incl", "hi_incl")))
    input_hash = xxhash64("load", "capacity_ah", "bounds", lit(repr(rules)))
    return (
        store.changed_days()
        .groupBy(*VEHICLE_DAY_KEYS)
        .agg(F.max("load").alias("load"))
        .join(vehicles, "vin")
        .join(
            ranges.groupBy("declare_type").agg(bounds.alias("bounds")),
            "declare_type",
            "left",
        )
        .select(*VEHICLE_DAY_KEYS, input_hash.alias("origin"))
    )


def _update_history(
    spark: SparkSession, data_dir: str, folder: str, vin_buckets: int, rules: StepRules
) -> DataFrame:
    """Load new record files, recompute days whose input hash changed, and return all features."""
    store = CleanFrames(spark, f"{folder}/clean_frames", vin_buckets)
    store.load(table_folder(spark, data_dir, "frame_records"))
    path = f"{folder}/resistance_history"
    input_hashes = checkpoint(_compute_day_input_hashes(store, data_dir, rules))
    hash_table = ParquetTable.like(input_hashes, f"{path}.origins")
    joined_hashes = input_hashes.join(
        hash_table.read().toDF(*VEHICLE_DAY_KEYS, "recorded"),
        list(VEHICLE_DAY_KEYS),
        "full",
    )
    stale_days = checkpoint(
        with_pt_from_stat_date(
            joined_hashes.filter("NOT origin <=> recorded").select(*VEHICLE_DAY_KEYS)
        )
    )
    frames = _join_rated_capacity(
        store.of_days(stale_days).select(*resistance.MEASUREMENT_COLUMNS), data_dir
    )
    resistance_frames = _load_resistance_frames(spark, data_dir, rules, frames)
    daily_features = with_pt_from_stat_date(
        resistance.compute_resistance_features(resistance_frames)
    )
    history_table = ParquetTable.like(daily_features, path, "pt")
    history_table.upsert(daily_features, VEHICLE_DAY_KEYS, superseded=stale_days)
    hash_table.replace_partitions(input_hashes)
    return history_table.read()


def resistance_feature_update(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    vin_buckets: int = VIN_BUCKETS,
    cell_columns: int | None = None,
    rules: StepRules = StepRules(),
) -> DataFrame:
    """Incrementally update the daily resistance features and export the changed rows.

    Returns the same rows as ``resistance_feature_daily`` on all records so far, but decodes only
    new files and recomputes only the vehicle-days affected by them or by changes to the vehicle
    info or model ranges. It shares its tables with ``resistance_car_filter``, and either job may
    run first.

    Each run with changes adds a folder of CSV files to ``resistance_deliveries``. The ``change``
    column marks a vehicle-day as ``new``, ``revised`` or ``withdrawn``. A day is withdrawn when,
    for example, its frames turn out to be duplicates of those in a late-arriving file.
    """
    folder = resolve_output_folder(spark, output_dir)
    history = _update_history(spark, data_dir, folder, vin_buckets, rules).drop("pt")
    export = IncrementalExport(
        spark, f"{folder}/resistance_deliveries", VEHICLE_DAY_KEYS
    )

    def write_changes(days: DataFrame, target_path: str) -> None:
        column_count = resolve_cell_column_count(
            days, "delta_res", export.path, cell_columns, rules.max_cells
        )
        write_csv(
            with_cell_columns(days, "delta_res", column_count), target_path, "overwrite"
        )

    export.deliver(history, write_changes)
    return history


def resistance_car_filter(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_day: Day | None = None,
    vin_buckets: int = VIN_BUCKETS,
    rule: SuspectRule = RESISTANCE_SUSPECT_RULE,
    step_rules: StepRules = StepRules(),
) -> DataFrame:
    """Select the vehicles with an abnormally high-resistance cell and publish their full history.

    ``max_diff`` is the day's largest excess over the pack median and ``max_cell`` is the cell that
    has it; low resistance is not a fault. Overwrites the run's partition of ``resistance_suspects``.

    Frames are stored in ``clean_frames`` and features in ``resistance_history``. Subsequent runs
    decode only new record files, including late arrivals, and recompute only the vehicle-days
    whose frames, capacity, ranges or rules have changed. The result matches a full recompute on
    all records so far.

    The run day defaults to the day after :func:`get_last_confirmed_day`. In that case, days up to
    one lookback window beyond it are also included, and later ones are reported in
    ``misdated_resistance_days``.
    """
    folder = resolve_output_folder(spark, output_dir)
    history = _update_history(spark, data_dir, folder, vin_buckets, step_rules)
    last_confirmed_day = get_last_confirmed_day(history)
    run_date = as_date(run_day or last_confirmed_day + timedelta(1))
    misdated_cutoff = last_confirmed_day + timedelta(1 + rule.look_back_days)
    misdated_days = history.filter(col("pt") >= as_partition(misdated_cutoff))
    publish_run(misdated_days, f"{folder}/misdated_resistance_days", run_date)
    daily_features = history.filter(
        col("pt") < as_partition(run_day or misdated_cutoff)
    ).withColumns(
        {"max_diff": array_max("delta_res"), "max_cell": argmax_position("delta_res")}
    )
    return publish_run(
        get_suspect_history(daily_features, run_date, rule),
        f"{folder}/resistance_suspects",
        run_date,
    )


def weak_cell_evidence(
    spark: SparkSession,
    data_dir: str,
    soc_limit: float = SuspectRule.warn_limit,
    rules: StepRules = StepRules(),
) -> DataFrame:
    """Check whether each vehicle's highest-resistance cell also drifts in state of charge.

    Agreement between the two signals is strong evidence that the cell is faulty.
    """
    cell_stats = (
        resistance.compute_resistance_features(
            _load_resistance_frames(spark, data_dir, rules)
        )
        .select("vin", posexplode("delta_res").alias("index", "deviation"))
        .groupBy("vin", (col("index") + 1).alias("cell"))
        .agg(F.count("*").alias("days"), avg("deviation").alias("excess"))
        .withColumn("largest", F.max("excess").over(Window.partitionBy("vin")))
    )
    max_resistance_cell = when(expr("largest - excess") <= VALUE_EPSILON, col("cell"))
    vehicles = checkpoint(
        cell_stats.groupBy("vin").agg(
            F.max("days").alias("res_days"),
            F.min(max_resistance_cell).alias("res_cell"),
            min_by("excess", max_resistance_cell).alias("res_excess"),
        )
    )

    soc_history = read_table(spark, data_dir, "soc_history")
    soc_days = with_soc_peak(
        lookup_join(soc_history, vehicles.select("vin", "res_cell"), "vin")
    )
    max_soc_deviation = F.min(
        struct(negative("max_diff"), argmax_position("delta_soc").alias("cell"))
    )
    soc_drift = (
        soc_days.filter(isnotnull("max_diff"))
        .groupBy("vin")
        .agg(
            max_soc_deviation["cell"].alias("soc_cell"),
            F.max("max_diff").alias("soc_peak"),
            F.max(try_element_at("delta_soc", col("res_cell"))).alias(
                "res_cell_soc_peak"
            ),
        )
    )
    is_confirmed = coalesce(col("res_cell_soc_peak") > soc_limit, lit(False))
    return vehicles.join(soc_drift, "vin", "left").withColumn("confirmed", is_confirmed)
