"""Data quality jobs for the frame feed: completeness, validity, stale duplicates and gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    unix_date,
    when,
    xxhash64,
)

from celldrift.functions.times import Day, partition_to_date
from celldrift.operators.dedup import deduplicate_frames, summarize_stale_frames
from celldrift.operators.frames import (
    with_arrival_delay,
    with_rejection_reason,
    with_event_time,
)
from celldrift.operators.models import with_cell_limits
from celldrift.operators.runs import compute_run_bounds
from celldrift.rules import FRAME_GAP_S, SuspectRule
from celldrift.sources.sinks import publish_days
from celldrift.sources.storage import resolve_output_folder
from celldrift.sources.tables import read_table

__all__ = [
    "frames_by_day",
    "valid_frames",
    "dedup_sleeping_frames",
    "gap_segments",
    "approx_active_vehicles",
]


def frames_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of each load day and car type by arrival status.

    Each row is either a duplicate or a frame that is on time, late, future-dated or has an invalid
    timestamp. ``vehicles`` counts the vehicles with an on-time frame, which are the ones the daily
    jobs process.
    """
    delay_conditions = {
        "on_time": "delay_days = 0",
        "late": "delay_days > 0",
        "ahead": "delay_days < 0",
        "invalid": "delay_days IS NULL",
    }
    frames = with_arrival_delay(read_table(spark, data_dir, "frames"))
    frame_counts = frames.groupBy(
        "pt", "car_type", "vin", "rowkey", "delay_days"
    ).count()
    return frame_counts.groupBy("pt", "car_type").agg(
        F.sum("count").alias("row_count"),
        F.sum(col("count") - 1).alias("repeats"),
        *(
            count_if(expr(condition)).alias(name)
            for name, condition in delay_conditions.items()
        ),
        count_distinct(when(expr(delay_conditions["on_time"]), col("vin"))).alias(
            "vehicles"
        ),
    )


def valid_frames(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_days: Sequence[Day] | None = None,
) -> DataFrame:
    """Validate each frame against the plausibility rules for its cell chemistry.

    Overwrites the load days' partitions of ``valid_frames`` and ``invalid_frames``. Returns one row
    per frame with its quarantine ``reason``, which is null for valid frames.
    """
    folder = resolve_output_folder(spark, output_dir)
    frames = read_table(spark, data_dir, "frames", load_days)
    frames_with_limits = with_cell_limits(
        frames, read_table(spark, data_dir, "pack_models")
    )
    validated = with_rejection_reason(frames_with_limits).select(
        *frames.columns, "reason"
    )

    accepted = deduplicate_frames(validated.filter(isnull("reason")).drop("reason"))
    rejected = deduplicate_frames(validated.filter(isnotnull("reason")))
    valid = publish_days(accepted, f"{folder}/valid_frames", frames, load_days)
    invalid = publish_days(rejected, f"{folder}/invalid_frames", frames, load_days)
    stored = valid.unionByName(invalid, allowMissingColumns=True)
    return stored.select("rowkey", "vin", "pt", "reason")


def dedup_sleeping_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stale readings resent by a controller in sleep mode.

    ``dropped`` counts the later frames in the same load day that repeated the reading.
    """
    return summarize_stale_frames(read_table(spark, data_dir, "frames"))


def gap_segments(
    spark: SparkSession, data_dir: str, gap_s: int = FRAME_GAP_S
) -> DataFrame:
    """Sessionize each vehicle's daily frames into contiguous segments to show when it reported."""
    frames = (
        with_event_time(read_table(spark, data_dir, "frames"))
        .select("vin", "stat_date", "rowkey", "epoch_s")
        .filter(isnotnull("stat_date"))
        .distinct()
    )
    column_renames = {"run_no": "segment_no", "pause_s": "gap_before_s"}
    return compute_run_bounds(frames, gap_s).withColumnsRenamed(column_renames)


def approx_active_vehicles(
    spark: SparkSession, data_dir: str, sketch_bits: int = 15
) -> DataFrame:
    """Estimate distinct active vehicles per car type for each load day and its lookback window.

    One HyperLogLog sketch per day and car type is merged over the window, so frames are read
    once and no VINs are shuffled. The default size has a standard error of about 0.6 percent.
    """
    daily_sketches = (
        read_table(spark, data_dir, "frames")
        .groupBy("pt", "car_type")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(xxhash64("vin"), sketch_bits).alias("vins"),
        )
    )
    lookback_days = SuspectRule.look_back_days
    day_window = Window.partitionBy("car_type").orderBy(
        unix_date(partition_to_date("pt"))
    )
    rolling_sketch = hll_union_agg("vins").over(
        day_window.rangeBetween(1 - lookback_days, 0)
    )
    return daily_sketches.select(
        "pt",
        "car_type",
        "row_count",
        hll_sketch_estimate("vins").alias("vehicles_day"),
        hll_sketch_estimate(rolling_sketch).alias(f"vehicles_{lookback_days}d"),
    )
