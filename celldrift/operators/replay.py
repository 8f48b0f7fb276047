"""Replay multiple weekly runs in a single pass.

``vin`` is replaced by a composite key of the VIN and run day, so each pair is treated as a separate
vehicle. The weekly operators work per vehicle and can therefore process all runs at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, datediff, explode, lit, struct

from celldrift.operators.dedup import deduplicate_days
from celldrift.operators.joins import lookup_join
from celldrift.operators.suspects import (
    DAYS_PER_WEEK,
    evidence,
    filter_lookback_window,
    screen_vehicles,
)
from celldrift.rules import SuspectRule


def list_mondays(after: date, until: date) -> list[date]:
    """Return the Mondays between ``after`` (exclusive) and ``until`` (inclusive)."""
    offsets = range(
        DAYS_PER_WEEK - after.weekday(), (until - after).days + 1, DAYS_PER_WEEK
    )
    return [after + timedelta(offset) for offset in offsets]


def _run_days_array(run_days: Sequence[date]) -> Column:
    return lit(sorted(set(run_days))).cast("array<date>")


def get_suspects_by_run(
    days: DataFrame, run_days: Sequence[date], rule: SuspectRule
) -> DataFrame:
    """Return, for each ``run_day``, the deduplicated prior days of that run's suspect vehicles."""
    matching_run_days = F.filter(
        _run_days_array(run_days),
        lambda run_day: datediff(run_day, "stat_date").between(1, rule.look_back_days),
    )
    evidence_days = evidence(
        filter_lookback_window(days, min(run_days, default=date.max), rule), rule
    )
    suspects = screen_vehicles(
        evidence_days.withColumn("run_day", explode(matching_run_days)), rule, "run_day"
    )
    run_days_by_vin = suspects.groupBy("vin").agg(
        collect_list("run_day").alias("run_day")
    )
    suspect_days = deduplicate_days(lookup_join(days, run_days_by_vin, "vin"))
    return suspect_days.withColumn("run_day", explode("run_day")).filter(
        "stat_date < run_day"
    )


def add_run_day_to_key(df: DataFrame) -> DataFrame:
    """Replace ``vin`` with a composite key of ``vin`` and ``run_day``, and drop ``run_day``."""
    return df.withColumn("vin", struct("vin", "run_day")).drop("run_day")


def run_day_from_key() -> Column:
    """Return the run day from the composite key built by :func:`add_run_day_to_key`."""
    return col("vin.run_day")


def split_run_day_from_key(df: DataFrame) -> DataFrame:
    """Split the key built by :func:`add_run_day_to_key` back into ``run_day`` and ``vin``."""
    return df.select("vin.run_day", "vin.vin", *df.drop("vin").columns)
