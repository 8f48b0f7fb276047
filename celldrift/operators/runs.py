"""Sessionize each vehicle-day's frames into runs, computed per slice and merged across slices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, max_by, min_by

from celldrift.operators.slices import (
    ROWS_BEFORE_CURRENT,
    DAY,
    IN_DAY,
    IN_SLICE,
    KEY_SPAN_SQL,
    SLICE,
    ROWS_THROUGH_CURRENT,
    VEHICLE_DAY_KEYS,
    repartition_by_slice,
    with_boundary_state,
)

RUN_KEYS = (*VEHICLE_DAY_KEYS, "run_no")


def _compute_run_boundary_state(slice_summaries: DataFrame, gap_s: int) -> DataFrame:
    """Compute each slice's frame and run offsets, and the durations of its first and last runs."""
    run_window = f"{DAY}, run_no"
    return (
        slice_summaries.selectExpr(
            "*", f"head.epoch_s - lag(tail.epoch_s) OVER ({IN_DAY}) AS pause_s"
        )
        .selectExpr(
            "*",
            f"sum(tail.frame_no) OVER ({IN_DAY} {ROWS_BEFORE_CURRENT}) AS frames_before",
            f"""count_if(pause_s >= {gap_s}) OVER ({IN_DAY} {ROWS_THROUGH_CURRENT})
                + sum(tail.piece_no) OVER ({IN_DAY} {ROWS_THROUGH_CURRENT}) - tail.piece_no AS runs_before""",
        )
        .selectExpr("*", "inline(array(head, tail))")
        .selectExpr("*", "runs_before + piece_no AS run_no")
        .selectExpr(
            "*",
            f"max(greatest_s) OVER ({run_window}) - min(least_s) OVER ({run_window}) AS run_s",
        )
        .groupBy(*VEHICLE_DAY_KEYS, "slice", "frames_before", "runs_before")
        .agg(
            min_by("run_s", "piece_no").alias("first_run_s"),
            max_by("run_s", "piece_no").alias("last_run_s"),
            F.max("piece_no").alias("last_piece_no"),
        )
        .drop(*VEHICLE_DAY_KEYS)
    )


def with_runs(frames: DataFrame, gap_s: int) -> DataFrame:
    """Add 1-based ``frame_no`` and 0-based ``run_no`` within the day, and the run's ``duration_s``.

    A new run starts when a frame is at least ``gap_s`` later than the previous one in rowkey order.
    ``piece_no`` numbers the partial runs, the portions of runs that fall within a single slice.
    """
    partial_runs = (
        repartition_by_slice(frames)
        .selectExpr(
            "*",
            f"row_number() OVER ({IN_SLICE}) AS frame_no",
            f"epoch_s - lag(epoch_s) OVER ({IN_SLICE}) AS pause_s",
        )
        .selectExpr(
            "*",
            f"count_if(pause_s >= {gap_s}) OVER ({IN_SLICE} {ROWS_THROUGH_CURRENT}) AS piece_no",
        )
        .selectExpr(
            "*",
            f"min(epoch_s) OVER ({SLICE}, piece_no) AS least_s",
            f"max(epoch_s) OVER ({SLICE}, piece_no) AS greatest_s",
        )
    )
    boundary_struct = "struct(frame_no, piece_no, epoch_s, least_s, greatest_s)"
    return with_boundary_state(
        partial_runs,
        lambda slice_summaries: _compute_run_boundary_state(slice_summaries, gap_s),
        head=f"min_by({boundary_struct}, frame_no)",
        tail=f"max_by({boundary_struct}, frame_no)",
    ).selectExpr(
        *frames.columns,
        "frame_no + coalesce(frames_before, 0) AS frame_no",
        "int(piece_no + coalesce(runs_before, 0)) AS run_no",
        """coalesce(CASE piece_no WHEN 0 THEN first_run_s WHEN last_piece_no THEN last_run_s END,
                    greatest_s - least_s) AS duration_s""",
    )


def summarize_runs(frames: DataFrame, gap_s: int, *extra_aggs: Column) -> DataFrame:
    """Return one row per run with its key bounds, frame count, duration and any ``extra_aggs``."""
    return (
        with_runs(frames, gap_s)
        .groupBy(*RUN_KEYS)
        .agg(
            F.min("rowkey").alias("first_rowkey"),
            F.max("rowkey").alias("last_rowkey"),
            count("*").alias("frame_count"),
            (F.max("epoch_s") - F.min("epoch_s")).alias("duration_s"),
            *extra_aggs,
        )
    )


def _merge_partial_runs(partial_runs: DataFrame, gap_s: int, *keys: str) -> DataFrame:
    """Merge consecutive partial runs within each group that are less than ``gap_s`` apart."""
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY first_rowkey"
    return (
        partial_runs.withColumn(
            "pause_s", expr(f"first_s - lag(last_s) OVER ({window_spec})")
        )
        .withColumn(
            "run_no",
            expr(
                f"int(count_if(pause_s >= {gap_s}) OVER ({window_spec} {ROWS_THROUGH_CURRENT}))"
            ),
        )
        .groupBy(*keys, "run_no")
        .agg(
            *(expr(f"min({name}) AS {name}") for name in ("first_rowkey", "least_s")),
            *(expr(f"max({name}) AS {name}") for name in ("last_rowkey", "greatest_s")),
            *(
                expr(f"min_by({name}, first_rowkey) AS {name}")
                for name in ("first_s", "pause_s")
            ),
            expr("max_by(last_s, first_rowkey) AS last_s"),
            expr("sum(frame_count) AS frame_count"),
        )
    )


def compute_run_bounds(frames: DataFrame, gap_s: int) -> DataFrame:
    """Summarize unfiltered frames like :func:`summarize_runs`, adding ``pause_s`` before each run.

    Frames do not need a run number here, so nothing is joined back. Frames are sorted within each
    key span, and only the resulting partial runs are merged across the day.
    """
    single_frame_runs = frames.selectExpr(
        *VEHICLE_DAY_KEYS,
        f"{KEY_SPAN_SQL} AS slice",
        *(f"rowkey AS {name}" for name in ("first_rowkey", "last_rowkey")),
        *(
            f"epoch_s AS {name}"
            for name in ("first_s", "last_s", "least_s", "greatest_s")
        ),
        "1 AS frame_count",
    )
    partial_runs = _merge_partial_runs(
        single_frame_runs, gap_s, *VEHICLE_DAY_KEYS, "slice"
    )
    duration_s = (col("greatest_s") - col("least_s")).alias("duration_s")
    return _merge_partial_runs(partial_runs, gap_s, *VEHICLE_DAY_KEYS).select(
        *RUN_KEYS, "first_rowkey", "last_rowkey", "frame_count", duration_s, "pause_s"
    )


def filter_long_runs(frames: DataFrame, gap_s: int, longer_than_s: int) -> DataFrame:
    """Return the frames of runs that last longer than ``longer_than_s``."""
    return with_runs(frames, gap_s).filter(col("duration_s") > longer_than_s)
