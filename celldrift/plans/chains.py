"""Resumable end-to-end pipelines from frames to published warnings.

The stages write ``<signal>_features``, ``_history``, ``_suspects`` and ``_warnings``, each reading
the previous table. Rerunning with the same ``output_dir`` skips a completed stage unless its load
days, its rules, the files of its input tables or an upstream stage have changed. A new
``run_name`` reruns all stages.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from celldrift.functions.times import Day, as_date, as_partition
from celldrift.operators.suspects import with_pt_from_stat_date, with_soc_peak
from celldrift.plans import daily, weekly
from celldrift.plans.history import get_history_table, merge_into_history
from celldrift.rules import DriftRules, SuspectRule, TemperatureRules
from celldrift.sources.sinks import ParquetTable, publish_run, read_runs
from celldrift.sources.stages import StageLog
from celldrift.sources.storage import list_day_partitions, resolve_output_folder
from celldrift.sources.tables import (
    SENTINEL_DATE,
    tables_fingerprint,
    is_real_day,
    filter_load_days,
    read_table,
)

__all__ = ["weekly_soc_run", "weekly_temp_run"]


class _PipelineRun:
    """Manages the tables and stage log of one pipeline run for one signal."""

    def __init__(
        self,
        spark: SparkSession,
        signal: str,
        data_dir: str,
        output_dir: str | None,
        load_days: Sequence[Day] | None,
        run_name: str | None,
    ) -> None:
        self.spark = spark
        self.signal = signal
        self.data_dir = data_dir
        self.load_days = (
            None if load_days is None else sorted(map(as_partition, load_days))
        )
        self.run_name = run_name
        self.folder = resolve_output_folder(spark, output_dir)
        self.log = StageLog(spark, f"{self.folder}/{signal}_stages")

    def state_of(
        self, *table_names: str, load_days: Sequence[Day] | None = None
    ) -> str:
        """Return a fingerprint of the given input tables' files."""
        inputs = (
            read_table(self.spark, self.data_dir, name, load_days)
            for name in table_names
        )
        return tables_fingerprint(*inputs, load_days=load_days)

    def update_history(
        self, new_features: DataFrame, frames: str, *extra_inputs: object
    ) -> tuple[DataFrame, date]:
        """Run the features and history stages; return the history and the day after it ends."""
        history_name = f"{self.signal}_history"
        history = get_history_table(new_features, self.folder, history_name)
        path = f"{self.folder}/{self.signal}_features"
        features = ParquetTable.like(new_features, path, *history.partition_by)

        def merge_features() -> None:
            stored_features = filter_load_days(features.read(), self.load_days)
            merge_into_history(
                stored_features, self.data_dir, self.folder, history_name
            )

        inputs = (
            self.run_name,
            self.load_days,
            self.state_of(frames, load_days=self.load_days),
        )
        self.log.run_once(
            "features",
            lambda: features.replace_partitions(new_features),
            *inputs,
            *extra_inputs,
        )
        self.log.run_once("history", merge_features, self.state_of(history_name))
        latest_partition = max(
            list_day_partitions(self.spark, history.path), default=SENTINEL_DATE
        )
        return history.read(), as_date(latest_partition) + weekly.ONE_DAY

    def publish(
        self, stage: str, day: date, compute: Callable[[], DataFrame], *inputs: object
    ) -> DataFrame:
        """Run a stage that writes one date partition, and return the stored partition."""
        path = f"{self.folder}/{self.signal}_{stage}"
        if not is_real_day(day):
            return publish_run(compute(), path, day)
        self.log.run_once(
            stage, lambda: publish_run(compute(), path, day), day, *inputs
        )
        return read_runs(self.spark, path, [day])


def get_merged_soc_suspects(
    history: DataFrame, run_day: date, rule: SuspectRule
) -> DataFrame:
    """Return the daily rows of suspect vehicles, using the lowest car type if frames conflict."""
    car_type_order = asc_nulls_last("car_type")
    return weekly.compute_soc_suspects(
        with_soc_peak(history), run_day, rule, prefer=car_type_order
    )


def weekly_soc_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_days: Sequence[Day] | None = None,
    run_name: str | None = None,
    rules: DriftRules = DriftRules(),
) -> DataFrame:
    """Run the state-of-charge pipeline: daily features, history, vehicle screening and warnings."""
    pipeline = _PipelineRun(spark, "soc", data_dir, output_dir, load_days, run_name)
    new_features = daily.new_soc_features(spark, data_dir, load_days)
    models_fingerprint = pipeline.state_of("pack_models", "ocv_curves")
    history, run_day = pipeline.update_history(
        new_features, "frames", models_fingerprint
    )
    suspects = pipeline.publish(
        "suspects",
        run_day,
        lambda: get_merged_soc_suspects(history, run_day, rules),
        rules,
    )
    return pipeline.publish(
        "warnings",
        run_day,
        lambda: weekly.compute_soc_warnings(
            with_pt_from_stat_date(suspects), data_dir, run_day, rules
        ),
        pipeline.state_of("vehicle_info"),
    )


def weekly_temp_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_days: Sequence[Day] | None = None,
    run_name: str | None = None,
    rules: TemperatureRules = TemperatureRules(),
) -> DataFrame:
    """Run the temperature pipeline on all probes: features, history, screening and warnings."""
    pipeline = _PipelineRun(spark, "temp", data_dir, output_dir, load_days, run_name)
    new_features = daily.new_temp_features(spark, data_dir, load_days, all_probes=True)
    history, run_day = pipeline.update_history(new_features, "raw_frames")
    previous_day = run_day - weekly.ONE_DAY
    suspects = pipeline.publish(
        "suspects",
        previous_day,
        lambda: weekly.compute_temp_suspects(history, run_day, rules),
        rules,
    )
    return pipeline.publish(
        "warnings",
        previous_day,
        lambda: weekly.compute_temp_warnings(suspects, data_dir, run_day, rules),
        pipeline.state_of("vehicle_info"),
    )
