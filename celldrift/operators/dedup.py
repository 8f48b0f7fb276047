"""Deduplicate rows and drop stale frames resent while a battery controller is in sleep mode."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    inline_outer,
    min_by,
    sort_array,
    struct,
)

from celldrift.functions.arrays import no_nulls_sql
from celldrift.operators.joins import unique_column_name

# Once the controller enters sleep mode, the telematics box resends these values and the cell
# voltages under new rowkeys.
STALE_FRAME_COLUMNS = ("bir", "total_current", "motor_voltage", "mileage")


def keep_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the first row per key, sorted by ``order_by``. Null keys are treated as equal.

    Spark applies the limit both before and after the shuffle, so each input task shuffles at most
    one row per key, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(order_by))
    rank_column = unique_column_name("place", df)
    return (
        df.withColumn(rank_column, row_number)
        .filter(col(rank_column) == 1)
        .drop(rank_column)
    )


def deduplicate_frames(frames: DataFrame) -> DataFrame:
    """Deduplicate frames by ``rowkey``. For a few narrow columns, ``distinct`` is cheaper."""
    return keep_first_per_key(frames, ["rowkey"], "rowkey")


def deduplicate_days(history: DataFrame) -> DataFrame:
    """Deduplicate the history to one row per vehicle-day."""
    return keep_first_per_key(history, ["vin", "stat_date"], "stat_date")


def collect_days_by_vehicle(history: DataFrame) -> DataFrame:
    """Collect each vehicle's distinct rows into ``days``, sorted by date, one entry per calendar day."""
    day_struct = struct("stat_date", *history.drop("vin", "stat_date").columns)
    return history.groupBy("vin").agg(sort_array(collect_set(day_struct)).alias("days"))


def deduplicate_and_sort_days(history: DataFrame) -> DataFrame:
    """Like :func:`deduplicate_days`, but with each vehicle's rows contiguous and sorted by date."""
    return collect_days_by_vehicle(history).select("vin", inline_outer("days"))


def with_reading_hash(
    frames: DataFrame, columns: Sequence[str] = STALE_FRAME_COLUMNS
) -> DataFrame:
    """Add ``reading``, a 128-bit hash of ``columns`` and the cell voltages.

    Comparing frames by hash lets Spark prune the voltage array when it is not needed downstream,
    which makes shuffles and streaming state several times smaller.
    """
    # Hash functions skip nulls, so include the null positions in the input.
    scalars = ", ".join(f"isnull({name}), {name}" for name in columns)
    null_layout = f"if({no_nulls_sql('vol_units')}, NULL, string(vol_units))"
    hash_inputs = f"{scalars}, array_size(vol_units), vol_units, {null_layout}"
    hash_sql = f"struct(xxhash64(1, {hash_inputs}), xxhash64(2, {hash_inputs}))"
    return frames.withColumn("reading", expr(hash_sql))


def drop_stale_frames(frames: DataFrame) -> DataFrame:
    """Keep only the earliest frame per vehicle-day and ``reading``."""
    return keep_first_per_key(frames, ["vin", "stat_date", "reading"], "rowkey")


def summarize_stale_frames(frames: DataFrame) -> DataFrame:
    """Return the earliest frame and duplicate count per vehicle, load date and reading."""
    keys = ["vin", "pt", "reading"]
    grouped = (
        with_reading_hash(frames)
        .select(*keys, "rowkey", "sending_time")
        .distinct()
        .groupBy(*keys)
    )
    return grouped.agg(
        F.min("rowkey").alias("rowkey"),
        min_by("sending_time", "rowkey").alias("sending_time"),
        (count("*") - 1).alias("dropped"),
        F.max("rowkey").alias("last_rowkey"),
    ).select("rowkey", "vin", "pt", "sending_time", "dropped", "last_rowkey")
