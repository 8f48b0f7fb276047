"""Coverage gaps in the weekly screening: vehicles without features can never trigger a warning."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from celldrift.operators.frames import all_of, first_failed_check, with_arrival_delay
from celldrift.operators.models import join_by_model
from celldrift.operators.register import get_latest_snapshot
from celldrift.operators.rests import is_parked
from celldrift.plans.daily import load_soc_rest_frames
from celldrift.rules import RestRules, SuspectRule
from celldrift.sources.tables import latest_load_day, read_vehicle_info, read_table

__all__ = ["unscreened_vehicles"]

# Frame filter stages in order, each mapped to the reason reported when no frame reaches it.
STAGE_REASONS = {
    "received": "silent",
    "on_time": "never_on_time",
    "covered": "model_not_covered",
    "resting": "never_resting",
}


def _count_frames_by_stage(
    frames: DataFrame, covered_models: DataFrame, rules: RestRules
) -> DataFrame:
    """Count the distinct frames that reach each stage, per vehicle."""
    models = covered_models.select("declare_type", lit(True).alias("is_covered"))
    conditions = [
        lit(True),
        col("delay_days") == 0,
        col("is_covered"),
        is_parked(rules) & (col("total_voltage") != 0),
    ]
    stage_flags = (
        all_of(conditions[: n + 1]).alias(stage)
        for n, stage in enumerate(STAGE_REASONS)
    )
    flagged_frames = join_by_model(with_arrival_delay(frames), models, "left").select(
        "vin", "rowkey", *stage_flags
    )
    counts = (count_if(stage).alias(stage) for stage in STAGE_REASONS)
    return flagged_frames.distinct().groupBy("vin").agg(*counts)


def unscreened_vehicles(
    spark: SparkSession,
    data_dir: str,
    window_days: int = SuspectRule.look_back_days,
    rules: RestRules = RestRules(),
) -> DataFrame:
    """List registered vehicles whose recent frames produced no state-of-charge feature, and why.

    The window ends on the latest load day. ``reason`` identifies the first stage that none of a
    vehicle's frames reached, and ``last_pt`` is its latest load day across all partitions.
    """
    latest_day = latest_load_day(spark, data_dir, "frames")
    load_days = [latest_day - timedelta(offset) for offset in range(window_days)]
    curves = read_table(spark, data_dir, "ocv_curves")
    monitored_models = read_table(spark, data_dir, "pack_models").filter("monitored")
    covered_models = monitored_models.join(curves, "declare_type", "left_semi")
    stage_counts = _count_frames_by_stage(
        read_table(spark, data_dir, "frames", load_days), covered_models, rules
    )
    last_seen = (
        read_table(spark, data_dir, "frames")
        .groupBy("vin")
        .agg(F.max("pt").alias("last_pt"))
    )
    screened_vins = (
        load_soc_rest_frames(spark, data_dir, load_days, rules).select("vin").distinct()
    )
    reason = first_failed_check(
        {label: col(stage) > 0 for stage, label in STAGE_REASONS.items()}
    )
    return (
        get_latest_snapshot(
            read_vehicle_info(spark, data_dir), "car_type", "declare_type"
        )
        .join(screened_vins, "vin", "left_anti")
        .join(stage_counts, "vin", "left")
        .fillna(0, list(STAGE_REASONS))
        .withColumn("reason", coalesce(reason, lit("no_usable_rest")))
        .join(last_seen, "vin", "left")
    )
