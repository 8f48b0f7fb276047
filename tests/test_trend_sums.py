"""Trends computed incrementally from running sums match a fit over the full history."""

import threading

import pytest

from celldrift.operators import trend_sums
from celldrift.plans.history_sql import LINEAR_TREND
from celldrift.plans.upkeep import cell_trend_update
from celldrift.sources.tables import read_table
from tests.compare import (
    assert_same_table,
    executed_plan,
    collect_sorted,
    run_sql,
    shuffled_columns,
)
from tests.rows import make_cell_history, make_history_row, write_tables


@pytest.fixture
def update(spark, tmp_path, monkeypatch):
    """Write a history file, verify the updated trends, and return the number of rows aggregated."""
    row_counts = []
    original_advanced_states = trend_sums.advanced_states

    def spy(states, days):
        row_counts.append(days.count())
        return original_advanced_states(states, days)

    def run(part: str, history_rows: list[dict]) -> int:
        data_dir = write_tables(tmp_path, part, soc_history=history_rows)
        trends_df = cell_trend_update(spark, data_dir, f"{data_dir}/out")
        assert_same_table(trends_df, run_sql(data_dir, LINEAR_TREND))
        return row_counts.pop()

    monkeypatch.setattr(trend_sums, "advanced_states", spy)
    return run


def test_incremental_update_reads_only_the_new_day(update, odd_tables):
    history_rows = odd_tables["soc_history"]
    update("old", [row for row in history_rows if row["pt"] < "20250628"])
    for pt in ("20250628", "20250629"):
        new_rows = [row for row in history_rows if row["pt"] == pt]
        assert update(pt, new_rows) == len(new_rows) > 0


def test_late_day_recomputes_its_vehicle_and_changed_file_recomputes_all(update):
    update(
        "0",
        make_cell_history("A", [1.0, 2.0, 9.0], [9, 4, 0])
        + make_cell_history("B", [3.0] * 20),
    )
    assert update("1", [make_history_row("A", 7, delta_soc=[28.0, None, 1.0])]) == 4
    assert update("0", make_cell_history("B", [5.0, 25.0])) == 3


def test_constant_cell_has_zero_slope_and_rerun_writes_nothing(spark, tmp_path):
    data_dir = write_tables(tmp_path, soc_history=make_cell_history("A", [30.1] * 300))
    for _ in range(2):
        trends_df = cell_trend_update(spark, data_dir, f"{data_dir}/out")
        assert collect_sorted(trends_df, "cell", "slope", "intercept") == [
            (1, 0.0, 30.1),
            (2, 0.0, 0.0),
        ]
    assert len(list(tmp_path.glob("out/cell_trends/turn=*"))) == 1


def test_running_sums_accumulate_across_batches_of_any_size(update):
    def make_row(age: int) -> dict:
        value = 20.0 - age / 3 + age * age % 7
        with_gaps, ends_early, starts_late = (
            value if present else None for present in (age % 3, age > 30, age < 20)
        )
        return make_history_row(
            "A", age, delta_soc=[value, with_gaps, ends_early, starts_late, None]
        )

    for ages in ([60], [58, 55, 54, 50, 49], [45, 44], [40, 37, 31], range(25, 0, -2)):
        assert update(str(ages[0]), [make_row(age) for age in ages] * 2) == 2 * len(
            ages
        )


def test_runtime_is_not_quadratic_in_history_length(spark, tmp_path):
    values = [day % 17 + day / 5000 for day in range(50_000)]
    data_dir = write_tables(tmp_path, soc_history=make_cell_history("A", values))
    # A single pass over the history takes a second or two; one pass per day would take many minutes.
    timeout_timer = threading.Timer(60, spark.sparkContext.cancelAllJobs)
    timeout_timer.start()
    try:
        trends = cell_trend_update(spark, data_dir, f"{data_dir}/out").toArrow()
    finally:
        timeout_timer.cancel()
    assert assert_same_table(trends, run_sql(data_dir, LINEAR_TREND)) == 2


def test_new_days_are_aggregated_before_merging_with_state(spark, odd_dir, tmp_path):
    history_df = read_table(spark, odd_dir, "soc_history")
    empty_state_df = spark.createDataFrame([], trend_sums.STATE_SCHEMA)
    earlier_df = history_df.filter("pt < '20250601'")
    later_df = history_df.filter("pt >= '20250601'")
    trend_sums.advanced_states(empty_state_df, earlier_df).write.parquet(
        f"{tmp_path}/sums"
    )
    plan = executed_plan(
        trend_sums.advanced_states(spark.read.parquet(f"{tmp_path}/sums"), later_df)
    )
    assert any("xy#" in columns for columns in shuffled_columns(plan))
    assert "SortAggregate" not in plan and " aggregate(" not in plan
