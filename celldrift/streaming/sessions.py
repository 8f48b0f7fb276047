"""Sessionization of the live frame stream into parked periods.

Spark's ``session_window`` emits a session only after the watermark closes it, and keeps all of a
vehicle's data under one key. Here frames are sessionized per vehicle-day, and only the segments at
midnight are merged across days. Open sessions appear immediately, and busy vehicles cause no skew.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_add,
    explode,
    expr,
    lag,
    lit,
    sequence,
    transform,
    unix_date,
)

from celldrift.functions.times import SECONDS_PER_DAY
from celldrift.operators.frames import MAX_DELAY_DAYS, filter_on_time_frames
from celldrift.operators.rests import is_parked
from celldrift.operators.slices import VEHICLE_DAY_KEYS
from celldrift.rules import RestRules
from celldrift.session import cached
from celldrift.sources.storage import checkpoint, resolve_output_folder
from celldrift.streaming.keyed_table import KeyedTable
from celldrift.streaming.runner import StreamOptions, read_stream
from celldrift.streaming.vehicle_days import refresh_affected_days

__all__ = ["stream_rest_sessions"]

SESSION_KEY = (*VEHICLE_DAY_KEYS, "start_s")


def _assign_session_numbers(
    spans: DataFrame, keys: Sequence[str], gap_s: int
) -> DataFrame:
    """Assign the same ``session_no`` to consecutive spans less than ``gap_s`` seconds apart."""
    window = Window.partitionBy(*keys).orderBy("start_s")
    is_after_gap = col("start_s") - lag("end_s").over(window) >= gap_s
    return spans.withColumn("after_gap", is_after_gap).withColumn(
        "session_no", count_if("after_gap").over(window)
    )


def _merge_spans(numbered_spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate to one span per ``session_no``. Frames, segments and sessions share this schema."""
    aggregations = {
        "stat_date": F.min,
        "start_s": F.min,
        "end_s": F.max,
        "frame_count": F.sum,
        "lowest_cell_v": F.min,
        "highest_cell_v": F.max,
    }
    sessions = numbered_spans.groupBy(*keys, "session_no").agg(
        *(
            agg_fn(name).alias(name)
            for name, agg_fn in aggregations.items()
            if name not in keys
        )
    )
    return sessions.drop("session_no")


def _touches_midnight(gap_s: int) -> Column:
    day_start_s = unix_date("stat_date").cast("bigint") * SECONDS_PER_DAY
    return (col("start_s") < day_start_s + gap_s) | (
        col("end_s") > day_start_s + (SECONDS_PER_DAY - gap_s)
    )


def _find_cross_midnight_sessions(
    new_edges: DataFrame, edges: KeyedTable, gap_s: int
) -> DataFrame:
    """Return all numbered midnight segments of the sessions that contain a row of ``new_edges``.

    Only days near the new segments are read. The range widens while a session may extend past it.
    """
    radius_days = 2
    while True:
        offsets = sequence(lit(-radius_days), lit(radius_days))
        days = explode(transform(offsets, lambda offset: date_add("stat_date", offset)))
        scope = new_edges.select("vin", days.alias("stat_date")).distinct()
        numbered_edges = _assign_session_numbers(edges.read(scope), ["vin"], gap_s)
        updated_edges = numbered_edges.join(new_edges, list(SESSION_KEY), "left_semi")
        linked_edges = checkpoint(
            numbered_edges.join(updated_edges, ["vin", "session_no"], "left_semi")
        )
        if (
            linked_edges.groupBy("vin", "session_no")
            .count()
            .filter(col("count") > radius_days)
            .isEmpty()
        ):
            return linked_edges
        radius_days *= 4


def _refresh(
    days: DataFrame,
    frames: DataFrame,
    sessions: KeyedTable,
    edges: KeyedTable,
    rules: RestRules,
) -> None:
    """Recompute the sessions and their midnight segments for the affected vehicle-days."""
    is_edge = _touches_midnight(rules.gap_s)
    numbered_spans = _assign_session_numbers(
        frames.distinct(), VEHICLE_DAY_KEYS, rules.gap_s
    )
    with cached(_merge_spans(numbered_spans, VEHICLE_DAY_KEYS)) as segments:
        sessions_df, new_edges = segments.filter(~is_edge), segments.filter(is_edge)
        if new_edges.count():
            edges.replace(new_edges, scope=days)
            linked_edges = _find_cross_midnight_sessions(new_edges, edges, rules.gap_s)
            # Preserve unrelated sessions on the other days that a cross-midnight session spans.
            other_days = linked_edges.select(*VEHICLE_DAY_KEYS).subtract(days)
            unaffected_df = sessions.read(other_days).join(
                linked_edges, list(SESSION_KEY), "left_anti"
            )
            sessions_df = sessions_df.unionByName(
                _merge_spans(linked_edges, ["vin"])
            ).unionByName(unaffected_df)
            days = other_days.union(days)
        exceeds_min_duration = expr("end_s - start_s") > rules.longer_than_s
        sessions.replace(sessions_df.filter(exceeds_min_duration), scope=days)


def stream_rest_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_delay_days: int = MAX_DELAY_DAYS,
    options: StreamOptions = StreamOptions(),
    rules: RestRules = RestRules(),
) -> DataFrame:
    """Maintain the parked periods longer than 30 seconds in ``rest_sessions``, by event time.

    A late frame can extend or merge sessions, even across midnight; superseded rows are deleted.
    """
    frames = read_stream(spark, data_dir, "frames", options).filter(is_parked(rules))
    spans = filter_on_time_frames(frames, max_delay_days).selectExpr(
        *VEHICLE_DAY_KEYS,
        "rowkey",
        "epoch_s AS start_s",
        "epoch_s AS end_s",
        "1L AS frame_count",
        "min_vofcells AS lowest_cell_v",
        "max_vofcells AS highest_cell_v",
    )
    path = f"{resolve_output_folder(spark, output_dir)}/rest_sessions"
    sessions, edges = (
        KeyedTable.like(
            spans.drop("rowkey"), table_dir, SESSION_KEY, options.vin_buckets
        )
        for table_dir in (path, f"{path}.midnight_pieces")
    )
    refresh_fn = functools.partial(
        _refresh, sessions=sessions, edges=edges, rules=rules
    )
    refresh_affected_days(spans, refresh_fn, path, options)
    return sessions.read().drop("stat_date")
