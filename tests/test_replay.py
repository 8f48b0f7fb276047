"""Batch replay of weekly runs matches computing each run individually."""

from datetime import date, timedelta

import pyarrow as pa

from celldrift.operators.replay import list_mondays
from celldrift.plans import replay
from celldrift.plans.replay_sql import as_of_sql
from celldrift.plans.weekly_sql import SOC_WARNINGS, TEMP_WARNINGS
from tests.compare import assert_same_table, list_data_files, collect_sorted, run_sql
from tests.rows import make_cell_history, make_frame, make_history_row, write_tables


def test_list_mondays_excludes_start_and_includes_end():
    assert list_mondays(date(2025, 6, 16), date(2025, 6, 30)) == [
        date(2025, 6, 23),
        date(2025, 6, 30),
    ]
    assert list_mondays(date(2025, 6, 22), date(2025, 6, 29)) == [date(2025, 6, 23)]


def test_each_replayed_run_matches_as_of_sql(spark, odd_dir):
    replayed_df = replay.warning_replay(spark, odd_dir)
    columns = replayed_df.drop("source", "pt").columns
    for source, sql, last_day in (
        ("soc", SOC_WARNINGS, 30),
        ("temp", TEMP_WARNINGS, 29),
    ):
        run_days = (
            f"DATE '{day}'"
            for day in list_mondays(date(2025, 2, 20), date(2025, 6, last_day))
        )
        queries = (
            f"SELECT {day} run_day, * FROM ({as_of_sql(sql, source, day)})"
            for day in run_days
        )
        expected = pa.concat_tables(
            run_sql(odd_dir, query).select(columns) for query in queries
        )
        assert (
            assert_same_table(
                replayed_df.filter(f"source = '{source}'")[columns], expected
            )
            > 20
        )


def test_single_run_is_rebuilt_from_stored_suspects(spark, tmp_path):
    tables = {
        "temp_history": [make_history_row("A", 8, avg2=15.0)],
        "vehicle_info": [make_frame("A", 0)],
    }
    input_dir = write_tables(
        tmp_path / "a", soc_history=make_cell_history("A", [12.0], [7]), **tables
    )
    out_dir = f"{tmp_path}/out"
    assert collect_sorted(replay.warning_replay(spark, input_dir, out_dir), "pt") == [
        ("20250623",)
    ]
    latest_runs = [("soc", "20250630"), ("temp", "20250629")]
    assert (
        collect_sorted(
            replay.warning_replay(spark, input_dir, out_dir, ["20250630"]),
            "source",
            "pt",
        )
        == latest_runs
    )

    files_before = list_data_files(f"{out_dir}/soc_warnings/pt=20250623")
    corrected_dir = write_tables(
        tmp_path / "b", soc_history=make_cell_history("A", [1.0]), **tables
    )
    rebuilt_df = replay.warning_replay(
        spark, corrected_dir, out_dir, ["20250630"], screen=False
    )
    assert collect_sorted(rebuilt_df, "source", "pt") == latest_runs
    assert (
        replay.warning_replay(spark, corrected_dir, out_dir, ["20250630"]).count() == 1
    )
    assert collect_sorted(spark.read.parquet(f"{out_dir}/soc_warnings"), "pt") == [
        (20250623,)
    ]
    assert list_data_files(f"{out_dir}/soc_warnings/pt=20250623") == files_before


def test_warning_changes_classifies_each_change_type(spark, tmp_path):
    soc_rows = [
        *make_cell_history("cleared", [12.0, 2.0], [7, 0]),
        *make_cell_history("eased", [11.0, 8.0], [10, 0]),
        *make_cell_history("escalated", [12.0, 21.0], [7, 0]),
        *make_cell_history("new", [12.0], [6]),
        *make_cell_history("unchanged", [12.0, 12.5], [7, 0]),
    ]
    temp_rows = [
        make_history_row("moved", 7, avg1=11.0, avg2=0.0),
        make_history_row("moved", 0, avg1=0.0, avg2=11.0),
    ]
    input_dir = write_tables(
        tmp_path,
        soc_history=soc_rows,
        temp_history=temp_rows,
        vehicle_info=[make_frame("moved", 0)],
    )
    changes_df = replay.warning_changes(spark, input_dir, f"{tmp_path}/out")
    columns = ("vin", "abnormal_units", "change", "previous_level", "current_level")
    assert collect_sorted(changes_df, *columns) == [
        ("cleared", "U1", "cleared", "中", None),
        ("eased", "U1", "eased", "中", "低"),
        ("escalated", "U1", "escalated", "中", "高"),
        ("moved", "U1", "cleared", "1", None),
        ("moved", "U2", "new", None, "1"),
        ("new", "U1", "new", None, "中"),
        ("unchanged", "U1", "unchanged", "中", "中"),
    ]
    details = dict(collect_sorted(changes_df, "vin", "fault_details"))
    assert details["cleared"].endswith("=12.0%") and details["unchanged"].endswith(
        "=12.5%"
    )
    replay.warning_changes(
        spark, input_dir, f"{tmp_path}/out", "2025-06-23", "2025-06-01"
    )
    partition_counts_df = (
        spark.read.parquet(f"{tmp_path}/out/warning_changes").groupBy("pt").count()
    )
    assert collect_sorted(partition_counts_df) == [(20250623, 5), (20250630, 7)]


def test_backtest_classifies_projections_as_reached_overdue_or_open(spark, tmp_path):
    # The smoothed values for the three days before 23 June are 12, 14 and 16, projecting to 30 on 29 June.
    deviations, ages = [10.0, 14.0, 18.0], [9, 8, 7]
    soc_rows = [
        *make_cell_history("open", deviations, ages),
        *make_cell_history("overdue", [*deviations, 1.0], [*ages, 0]),
        *make_cell_history("reached", [*deviations, 30.0, 31.0], [*ages, 2, 1]),
    ]
    temp_rows = [
        make_history_row("hot", age, avg3=-v)
        for v, age in zip([*deviations, 30.0], [*ages, 1])
    ]
    input_dir = write_tables(tmp_path, soc_history=soc_rows * 2, temp_history=temp_rows)
    run_day = date(2025, 6, 23)
    due_date = date(2025, 6, 29)
    day_before_due = due_date - timedelta(1)
    assert collect_sorted(replay.date30_backtest(spark, input_dir)) == [
        ("soc", run_day, "open", 1, due_date, None, None, None, "open"),
        ("soc", run_day, "overdue", 1, due_date, None, None, due_date, "overdue"),
        (
            "soc",
            run_day,
            "reached",
            1,
            due_date,
            due_date - timedelta(2),
            -2,
            day_before_due,
            "reached",
        ),
        (
            "temp",
            run_day,
            "hot",
            0,
            due_date,
            day_before_due,
            -1,
            day_before_due,
            "reached",
        ),
    ]


def test_empty_histories_produce_no_runs(spark, tmp_path):
    input_dir = write_tables(tmp_path, soc_history=[], temp_history=[], vehicle_info=[])
    assert replay.warning_replay(spark, input_dir, f"{tmp_path}/out").collect() == []
    assert replay.warning_changes(spark, input_dir, f"{tmp_path}/out").collect() == []
    assert replay.date30_backtest(
        spark, input_dir
    ).collect() == [] and not list_data_files(tmp_path / "out")
