"""Detect steps in pack current between consecutive frames, and the time gaps between steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, when

from celldrift.functions import packs
from celldrift.operators.slices import (
    ROWS_BEFORE_CURRENT,
    DAY,
    IN_DAY,
    IN_SLICE,
    SLICE,
    repartition_by_slice,
    with_boundary_state,
)
from celldrift.rules import FRAME_GAP_S


def _compute_step_boundary_state(
    slice_summaries: DataFrame, step_s: Column, gap_s: int
) -> DataFrame:
    """Compute each slice's next frame, previous step time, and daily step and break counts.

    Whether a slice's last frame is a step, or its first step is a break, depends on other slices.
    """
    previous_step_sql = f"last(coalesce(step_s, last_step_s), true) OVER ({IN_DAY} {ROWS_BEFORE_CURRENT})"
    return (
        slice_summaries.selectExpr("*", "tail.*", f"lead(head) OVER ({IN_DAY}) AS next")
        .select("*", step_s)
        .selectExpr("*", f"{previous_step_sql} AS step_before_s")
        .selectExpr(
            "slice",
            "next AS next_head",
            "step_before_s",
            f"sum(steps + int(step_s IS NOT NULL)) OVER ({DAY}) AS day_steps",
            f"""sum(breaks + if(first_step_s - step_before_s >= {gap_s}, 1, 0)
                    + if(step_s - coalesce(last_step_s, step_before_s) >= {gap_s}, 1, 0))
                OVER ({DAY}) AS day_breaks""",
        )
    )


def detect_current_steps(frames: DataFrame, gap_s: int = FRAME_GAP_S) -> DataFrame:
    """Return the frames after which the current changes by at least a tenth of ``capacity_ah``.

    Adds the change as ``step_a``, plus the key, time and cell voltages (if present) of the next
    frame in the vehicle-day. ``is_break`` flags steps at least ``gap_s`` after the previous step.
    ``break_count`` and ``run_frames`` count the day's break and non-break steps. ``slice``
    identifies the step's slice, and ``is_split`` indicates whether the day has multiple slices.
    """
    lead_columns = [
        name for name in ("rowkey", "epoch_s", "vol_units") if name in frames.columns
    ]
    frame_struct = f"struct({', '.join(lead_columns)}, total_current)"
    step_a = packs.current_step_a(col("total_current"), col("next.total_current"))
    is_step = packs.is_large_step(step_a, col("capacity_ah"))
    step_s = when(is_step, col("epoch_s")).alias("step_s")
    frame_pairs = (
        repartition_by_slice(frames)
        .selectExpr("*", f"lead({frame_struct}) OVER ({IN_SLICE}) AS next")
        .select("*", step_s)
        .selectExpr(
            "*",
            f"step_s - last(step_s, true) OVER ({IN_SLICE} {ROWS_BEFORE_CURRENT}) AS pause_s",
        )
    )
    pairs_with_state = with_boundary_state(
        frame_pairs,
        lambda slice_summaries: _compute_step_boundary_state(
            slice_summaries, step_s, gap_s
        ),
        head=f"min_by({frame_struct}, rowkey)",
        tail="max_by(struct(epoch_s, total_current, capacity_ah), rowkey)",
        steps="count(step_s)",
        breaks=f"count_if(pause_s >= {gap_s})",
        first_step_s="min_by(step_s, rowkey) FILTER (WHERE step_s IS NOT NULL)",
        last_step_s="max_by(step_s, rowkey) FILTER (WHERE step_s IS NOT NULL)",
    )
    pause_s = f"epoch_s - coalesce(lag(epoch_s) OVER ({IN_SLICE}), step_before_s)"
    return (
        pairs_with_state.withColumn("next", coalesce("next", "next_head"))
        .filter(is_step)
        .select(
            "*",
            step_a.alias("step_a"),
            expr(f"{pause_s} >= {gap_s} IS TRUE AS is_break"),
        )
        .selectExpr(
            *frames.columns,
            *(f"next.{name} AS next_{name}" for name in lead_columns),
            "step_a",
            "is_break",
            f"coalesce(day_breaks, count_if(is_break) OVER ({SLICE})) AS break_count",
            f"coalesce(day_steps - day_breaks, count_if(!is_break) OVER ({SLICE})) AS run_frames",
            "slice",
            "day_steps IS NOT NULL AS is_split",
        )
    )
