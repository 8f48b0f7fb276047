"""Jobs that span multiple weekly runs: backfills, run comparisons and projection backtests.

Each run uses only data from before its run day, and all runs of a signal are computed together.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from celldrift.functions.messages import severity
from celldrift.functions.times import (
    Day,
    as_date,
    as_partition,
    partition_to_date,
    date_to_partition,
)
from celldrift.operators import grading, notices, replay, suspects
from celldrift.operators.joins import lookup_join
from celldrift.operators.register import MODEL_COLUMNS
from celldrift.operators.series import get_drifting_points
from celldrift.operators.temperature import compute_temperature_trends
from celldrift.plans.weekly import ONE_DAY
from celldrift.rules import DriftRules, SuspectRule, TemperatureRules
from celldrift.sources.sinks import (
    ParquetTable,
    empty_dataframe,
    publish_runs,
    read_runs,
)
from celldrift.sources.storage import checkpoint, resolve_output_folder
from celldrift.sources.tables import (
    is_real_day,
    latest_load_day,
    read_vehicle_info,
    read_table,
)

__all__ = ["warning_replay", "warning_changes", "date30_backtest"]

REPLAYED_COLUMNS = (
    "run_day",
    "vin",
    "abnormal_units",
    "warn_level",
    "start_time",
    "end_time",
    "suggestion",
    "fault_details",
    "warn_kind",
    *MODEL_COLUMNS,
    "pt",
)


def _replay_cell_warnings(
    days: DataFrame, register: DataFrame, rules: DriftRules
) -> DataFrame:
    return notices.build_cell_warnings(
        notices.build_cell_findings(days, register, replay.run_day_from_key(), rules)
    )


def _replay_probe_warnings(
    days: DataFrame, register: DataFrame, rules: TemperatureRules
) -> DataFrame:
    trends = compute_temperature_trends(days, rules)
    return notices.build_temperature_warnings(
        trends, register, replay.run_day_from_key(), rules
    )


def _replay_cell_projections(days: DataFrame, rules: DriftRules) -> DataFrame:
    run_day = replay.run_day_from_key()
    levels = grading.compute_cell_levels(
        get_drifting_points(days, run_day, rules), run_day, rules
    )
    return levels.filter(col("level") == grading.HEADING_FOR_CRITICAL)


def _replay_probe_projections(days: DataFrame, rules: TemperatureRules) -> DataFrame:
    return compute_temperature_trends(days, rules).withColumn("cell", lit(0))


@dataclass(frozen=True)
class _SignalConfig:
    """Per-signal settings for the weekly jobs. ``pt`` is the run day minus ``pt_lag`` days."""

    name: str
    rules: SuspectRule
    pt_lag: int
    with_peak: Callable[[DataFrame], DataFrame]
    warn: Callable[..., DataFrame]
    project: Callable[..., DataFrame]
    observed: str

    def history(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the signal's daily features, including ``max_diff``."""
        return self.with_peak(read_table(spark, data_dir, f"{self.name}_history"))

    def warnings(self, days: DataFrame, data_dir: str) -> DataFrame:
        """Compute the warnings for each ``run_day`` from the daily rows of that run's suspects."""
        vehicle_info = read_vehicle_info(days.sparkSession, data_dir)
        return replay.split_run_day_from_key(
            self.warn(_key_by_run(days), vehicle_info, self.rules)
        )


def _key_by_run(days: DataFrame) -> DataFrame:
    return replay.add_run_day_to_key(suspects.with_pt_from_stat_date(days))


def _union_signals(
    compute: Callable[[_SignalConfig], DataFrame],
    soc_rules: DriftRules,
    temp_rules: TemperatureRules,
) -> DataFrame:
    """Union the results of ``compute`` for both signals, prepending the name as ``source``."""
    soc_args = (
        suspects.with_soc_peak,
        _replay_cell_warnings,
        _replay_cell_projections,
        "get(delta_soc, cell - 1)",
    )
    temp_args = (
        suspects.with_temperature_peak,
        _replay_probe_warnings,
        _replay_probe_projections,
        "max_diff",
    )
    signals = (
        _SignalConfig("soc", soc_rules, 0, *soc_args),
        _SignalConfig("temp", temp_rules, 1, *temp_args),
    )
    signal_dfs = (
        compute(signal).select(lit(signal.name).alias("source"), "*")
        for signal in signals
    )
    return functools.reduce(DataFrame.unionByName, signal_dfs)


def _list_run_days(history: DataFrame) -> list[date]:
    first_day, last_day = history.agg(F.min("stat_date"), F.max("stat_date")).first()
    return replay.list_mondays(first_day, last_day + ONE_DAY) if first_day else []


def warning_replay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_days: Sequence[Day] | None = None,
    screen: bool = True,
    soc_rules: DriftRules = DriftRules(),
    temp_rules: TemperatureRules = TemperatureRules(),
) -> DataFrame:
    """Backfill the weekly warnings for past run days after missed runs or a rule change.

    ``run_days`` defaults to every Monday covered by the signal's history. Only those runs'
    partitions are overwritten in the two suspect tables and the two warning tables. With
    ``screen=False``, screening is skipped and the warnings are rebuilt from the stored suspects.
    """
    folder = resolve_output_folder(spark, output_dir)

    def backfill_signal(signal: _SignalConfig) -> DataFrame:
        history = signal.history(spark, data_dir)
        run_dates = (
            _list_run_days(history)
            if run_days is None
            else sorted({*map(as_date, run_days)})
        )
        partitions = [run_date - timedelta(signal.pt_lag) for run_date in run_dates]
        pt = date_to_partition(date_sub("run_day", signal.pt_lag))
        run_day = date_add(partition_to_date("pt"), signal.pt_lag)

        def publish(df: DataFrame, table_suffix: str) -> DataFrame:
            path = f"{folder}/{signal.name}_{table_suffix}"
            stored = publish_runs(
                df.withColumn("pt", pt).drop("run_day"), path, partitions
            )
            return stored.withColumn("run_day", run_day)

        if screen or not run_dates:
            suspect_days = publish(
                replay.get_suspects_by_run(history, run_dates, signal.rules), "suspects"
            )
        else:
            suspect_days = read_runs(
                spark, f"{folder}/{signal.name}_suspects", partitions
            )
            suspect_days = suspect_days.withColumn("run_day", run_day)
        return publish(signal.warnings(suspect_days, data_dir), "warnings").select(
            *REPLAYED_COLUMNS
        )

    return _union_signals(backfill_signal, soc_rules, temp_rules)


def _changes(warnings: DataFrame, previous_day: date, day: date) -> DataFrame:
    def get_warning_for_run(run_day: date) -> Column:
        warning = struct("warn_level", "suggestion", "fault_details")
        return F.max(when(col("run_day") == run_day, warning))

    severity_delta = severity(col("current.warn_level")) - severity(
        col("previous.warn_level")
    )
    change_type = (
        when(isnull("previous"), "new")
        .when(isnull("current"), "cleared")
        .when(severity_delta > 0, "escalated")
        .when(severity_delta < 0, "eased")
        .otherwise("unchanged")
    )
    latest_warning = coalesce("current", "previous")
    return (
        warnings.groupBy("vin", "abnormal_units")
        .agg(
            get_warning_for_run(previous_day).alias("previous"),
            get_warning_for_run(day).alias("current"),
        )
        .select(
            lit(day).alias("run_day"),
            "vin",
            "abnormal_units",
            change_type.alias("change"),
            col("previous.warn_level").alias("previous_level"),
            col("current.warn_level").alias("current_level"),
            *(
                latest_warning[name].alias(name)
                for name in ("suggestion", "fault_details")
            ),
        )
    )


def warning_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_day: Day | None = None,
    previous_run_day: Day | None = None,
    soc_rules: DriftRules = DriftRules(),
    temp_rules: TemperatureRules = TemperatureRules(),
) -> DataFrame:
    """Classify warnings as new, escalated, eased, unchanged or cleared for the service desk.

    ``previous_run_day`` defaults to one week before the run day. Overwrites the run day's partition
    for each source in ``warning_changes``.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/warning_changes"

    def compare_runs(signal: _SignalConfig) -> DataFrame:
        table_name = f"{signal.name}_history"
        day = as_date(run_day or latest_load_day(spark, data_dir, table_name) + ONE_DAY)
        run_dates = [
            as_date(previous_run_day or day - timedelta(suspects.DAYS_PER_WEEK)),
            day,
        ]
        suspect_days = replay.get_suspects_by_run(
            signal.history(spark, data_dir), run_dates, signal.rules
        )
        changes = _changes(
            signal.warnings(checkpoint(suspect_days), data_dir), *run_dates
        )
        if not is_real_day(day):
            return empty_dataframe(spark, changes.schema)
        partition_spec = {"pt": lit(as_partition(day)), "source": lit(signal.name)}
        output = changes.withColumns(partition_spec)
        target_partitions = spark.range(1).withColumns(partition_spec)
        table = ParquetTable.like(output, path, *partition_spec, rebalance=False)
        table.replace_partitions(output, target_partitions)
        return table.read_partitions(target_partitions).drop(*partition_spec)

    return _union_signals(compare_runs, soc_rules, temp_rules)


def date30_backtest(
    spark: SparkSession,
    data_dir: str,
    soc_rules: DriftRules = DriftRules(),
    temp_rules: TemperatureRules = TemperatureRules(),
) -> DataFrame:
    """Backtest each Monday's projected critical dates against later observations.

    The outcome is ``reached`` if the deviation became critical, ``overdue`` if it did not and there
    is data on or after the projected date, and ``open`` otherwise. ``error_days`` is negative if
    the deviation became critical earlier than projected. Probe trends use ``cell`` 0.
    """

    def backtest_signal(signal: _SignalConfig) -> DataFrame:
        history = signal.history(spark, data_dir)
        suspect_days = checkpoint(
            replay.get_suspects_by_run(history, _list_run_days(history), signal.rules)
        )
        all_projections = replay.split_run_day_from_key(
            signal.project(_key_by_run(suspect_days), signal.rules)
        )
        keys = ["run_day", "vin", "cell", "date30"]
        projections = checkpoint(
            all_projections.filter("date30 >= run_day").select(keys)
        )
        observed_value = expr(signal.observed)
        critical_day = when(observed_value >= signal.rules.critical, col("stat_date"))
        actuals = (
            lookup_join(history, projections, "vin")
            .filter(observed_value.isNotNull() & expr("stat_date >= run_day"))
            .groupBy(keys)
            .agg(
                F.min(critical_day).alias("reached_on"),
                F.max("stat_date").alias("last_seen"),
            )
        )
        outcome = (
            when(isnotnull("reached_on"), "reached")
            .when(expr("last_seen >= date30"), "overdue")
            .otherwise("open")
        )
        return projections.join(actuals, keys, "left").select(
            *keys,
            "reached_on",
            datediff("reached_on", "date30").alias("error_days"),
            "last_seen",
            outcome.alias("outcome"),
        )

    return _union_signals(backtest_signal, soc_rules, temp_rules)
