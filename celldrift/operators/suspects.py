"""Weekly screening for vehicles and cells that exceed deviation limits in the look-back window."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    flatten,
    inline,
    least,
    lit,
    max_by,
    next_day,
    row_number,
    sequence,
    size,
    sort_array,
    transform,
    when,
)

from celldrift.functions.arrays import max_abs
from celldrift.functions.times import RunDay, days_before, date_to_partition
from celldrift.operators.dedup import deduplicate_days, keep_first_per_key
from celldrift.operators.joins import of_vehicles
from celldrift.operators.slices import VEHICLE_DAY_KEYS
from celldrift.rules import DriftRules, SuspectRule

DAYS_PER_WEEK = 7


def with_soc_peak(history: DataFrame) -> DataFrame:
    """Add ``max_diff``, the day's largest cell deviation."""
    return history.withColumn("max_diff", array_max("delta_soc"))


def probe_deviation_array(history: DataFrame) -> Column:
    """Combine a temperature history's ``avg<N>`` columns and any ``more_probes`` into one array."""
    probe_count = sum(bool(re.fullmatch(r"avg\d+", name)) for name in history.columns)
    columns_sql = ", ".join(f"avg{probe}" for probe in range(1, probe_count + 1))
    probes = expr(f"array({columns_sql})")
    if "more_probes" not in history.columns:
        return probes
    return concat(probes, coalesce("more_probes", array()))


def with_temperature_peak(history: DataFrame) -> DataFrame:
    """Add ``max_diff``, the day's largest absolute probe deviation, whether hot or cold."""
    return history.withColumn("max_diff", max_abs(probe_deviation_array(history)))


def with_pt_from_stat_date(days: DataFrame) -> DataFrame:
    """Derive the ``pt`` partition column from ``stat_date``, matching the history tables."""
    return days.withColumn("pt", date_to_partition("stat_date"))


def filter_lookback_window(
    history: DataFrame, run_day: RunDay, rule: SuspectRule
) -> DataFrame:
    """Return the rows in the look-back window, filtering on ``pt`` to enable partition pruning."""
    return history.filter(
        col("pt") >= date_to_partition(days_before(run_day, rule.look_back_days))
    )


def get_daily_peaks(days: DataFrame) -> DataFrame:
    """Return the distinct ``(vin, stat_date, max_diff)`` rows, dropping the array columns."""
    return days.select("vin", "stat_date", "max_diff").distinct()


def evidence(days: DataFrame, rule: SuspectRule) -> DataFrame:
    """Return the few :func:`get_daily_peaks` rows that reach the warning or peak limit."""
    return get_daily_peaks(
        days.filter(col("max_diff") >= min(rule.warn_limit, rule.peak_limit))
    )


def is_suspect(warn_days: Column, peak: Column, rule: SuspectRule) -> Column:
    """Return whether ``warn_days`` or ``peak`` reaches its threshold, treating null as false."""
    return coalesce(
        (warn_days >= rule.warn_days) | (peak >= rule.peak_limit), lit(False)
    )


def screen_vehicles(
    high_peaks: DataFrame, rule: SuspectRule, *extra_keys: str
) -> DataFrame:
    """Return the suspect vehicles in a window's :func:`evidence`, grouped by any ``extra_keys``."""
    warn_day = when(col("max_diff") >= rule.warn_limit, col("stat_date"))
    vehicle_stats = high_peaks.groupBy(*extra_keys, "vin").agg(
        count(warn_day).alias("warn_days"),
        F.max(warn_day).alias("last_warn_day"),
        F.max("max_diff").alias("peak"),
    )
    return vehicle_stats.filter(is_suspect(col("warn_days"), col("peak"), rule))


def get_suspect_history(
    days: DataFrame, run_day: date, rule: SuspectRule, prefer: Column | None = None
) -> DataFrame:
    """Return the full, deduplicated history of the vehicles that are suspect on the run day.

    Rows of the same vehicle-day are assumed identical, unless ``prefer`` gives their precedence.
    Only the look-back window is screened, without its arrays, and only the suspects' arrays are
    shuffled. Their VINs filter the scan, so most other rows are skipped if it is sorted by VIN.
    """
    recent_days = filter_lookback_window(days, run_day, rule)
    if prefer is not None:
        recent_days = keep_first_per_key(recent_days, VEHICLE_DAY_KEYS, prefer)
    suspect_days = of_vehicles(days, screen_vehicles(evidence(recent_days, rule), rule))
    return (
        deduplicate_days(suspect_days)
        if prefer is None
        else keep_first_per_key(suspect_days, VEHICLE_DAY_KEYS, prefer)
    )


def compute_weekly_screens(
    days: DataFrame, last_run_day: date, rule: SuspectRule
) -> DataFrame:
    """Screen vehicles as of every Monday up to ``last_run_day``, counting consecutive weeks listed.

    Each day that reaches a limit is exploded to the few Mondays whose look-back window contains it,
    so the history is read only once.
    """
    first_monday = next_day("stat_date", "Monday")
    end_date = least(date_add("stat_date", rule.look_back_days), lit(last_run_day))
    offsets = sequence(lit(0), datediff(end_date, first_monday), lit(DAYS_PER_WEEK))
    mondays = when(
        first_monday <= end_date,
        transform(offsets, lambda offset: date_add(first_monday, offset)),
    )
    weekly_suspects = screen_vehicles(
        evidence(days, rule).withColumn("run_day", explode(mondays)), rule, "run_day"
    )

    listing_no = row_number().over(Window.partitionBy("vin").orderBy("run_day"))
    # Gaps and islands: consecutive Mondays are a week apart, so this is constant within a streak.
    streak_key = date_sub("run_day", col("listing_no") * DAYS_PER_WEEK)
    streak_window = Window.partitionBy("vin", streak_key).orderBy("run_day")
    return weekly_suspects.withColumn("listing_no", listing_no).select(
        "run_day",
        "vin",
        "warn_days",
        "peak",
        row_number().over(streak_window).alias("weeks_in_a_row"),
        (col("listing_no") == 1).alias("first_time"),
    )


def find_drifting_packs(
    history: DataFrame, run_day: RunDay, rules: DriftRules
) -> DataFrame:
    """Return one row per suspect vehicle with cells over the warning limit in the look-back window.

    ``readings`` holds those values as ``(cell, stat_date, value)``, at most one per cell and day
    of the window. ``bad_cell_list`` holds the cell numbers, and ``pack_wide`` indicates whether
    there are at least ``rules.pack_wide_cells`` of them.
    """
    peak = array_max("delta_soc")
    high_peak_days = filter_lookback_window(history, run_day, rules).filter(
        peak >= min(rules.warn_limit, rules.peak_limit)
    )
    readings = expr(
        "transform(delta_soc, (value, i) -> struct(i + 1 AS cell, stat_date, value))"
    )
    readings_over_limit = F.filter(
        readings, lambda reading: reading["value"] > rules.warn_limit
    )
    warn_day = when(peak >= rules.warn_limit, col("stat_date"))
    vehicle_stats = high_peak_days.groupBy("vin").agg(
        size(collect_set(warn_day)).alias("warn_days"),
        F.max(peak).alias("peak"),
        flatten(collect_set(readings_over_limit)).alias("readings"),
    )
    drifting_cells = sort_array(array_distinct("readings.cell"))
    return (
        vehicle_stats.filter(is_suspect(col("warn_days"), col("peak"), rules))
        .filter("size(readings) > 0")
        .select("vin", "readings", drifting_cells.alias("bad_cell_list"))
        .withColumn("pack_wide", size("bad_cell_list") >= rules.pack_wide_cells)
    )


def explode_drifting_cells(drifting_packs: DataFrame) -> DataFrame:
    """Return one row per cell of :func:`find_drifting_packs`, with its days over limit and peak."""
    return (
        drifting_packs.select("vin", "pack_wide", inline("readings"))
        .groupBy("vin", "cell")
        .agg(
            count("*").alias("days_over"),
            F.min("stat_date").alias("first_over"),
            F.max("value").alias("peak"),
            bool_or("pack_wide").alias("pack_wide"),
        )
    )


def summarize_recent_activity(
    history: DataFrame, run_day: RunDay, rule: SuspectRule
) -> DataFrame:
    """Return each vehicle's first and last day in the look-back window, and its latest mileage."""
    return (
        filter_lookback_window(history, run_day, rule)
        .groupBy("vin")
        .agg(
            F.min("stat_date").alias("start_date"),
            F.max("stat_date").alias("end_date"),
            max_by("end_mileage", "stat_date").alias("end_mileage"),
        )
    )
