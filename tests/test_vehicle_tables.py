"""Catalog table layouts reduce scanned rows, avoid shuffles and prune old snapshots."""

import json
from datetime import date

import pytest

from celldrift.operators import suspects
from celldrift.operators.joins import of_vehicles, create_vin_df
from celldrift.operators.register import with_model_columns
from celldrift.operators.timelines import build_vehicle_timelines
from celldrift.plans import fleet, review, weekly
from celldrift.plans.fleet_sql import LATEST_SNAPSHOT
from celldrift.plans.weekly_sql import SOC_CAR_FILTER
from celldrift.rules import SuspectRule
from celldrift.sources import metastore
from celldrift.sources.catalog import ensure_database
from celldrift.sources.schemas import TABLE_SCHEMAS
from celldrift.sources.tables import latest_load_day, read_table
from celldrift.stores import vehicle_tables
from celldrift.stores.vehicle_tables import sync_bucketed_table
from tests.compare import (
    assert_same_table,
    executed_plan,
    list_data_files,
    collect_sorted,
    run_sql,
    shuffled_columns,
)
from tests.rows import make_history_row, write_tables


@pytest.fixture(scope="module")
def bucketed(spark, odd_dir) -> str:
    database = ensure_database(spark, None)
    for name in review.CASE_TABLES:
        sync_bucketed_table(spark, odd_dir, name, database, buckets=4)
    return f"catalog:{database}"


def list_table_files(spark, table: str) -> set:
    return list_data_files(metastore.get_location(spark, table).removeprefix("file:"))


def test_scanned_rows_scale_with_fraction_of_requested_vins(spark, tmp_path):
    vins = [f"V{i:04d}" for i in range(2000)]
    database = ensure_database(spark, None)
    history_rows = [
        make_history_row(vin, age, delta_soc=[age / 7])
        for age in range(25)
        for vin in vins
    ]
    data_dir = write_tables(tmp_path, soc_history=history_rows)
    sync_bucketed_table(
        spark, data_dir, "soc_history", database, buckets=2, row_group_bytes=8000
    )
    history_df = read_table(spark, f"catalog:{database}", "soc_history")

    def measure_scan_fraction(step: int) -> float:
        filtered_df = of_vehicles(history_df, create_vin_df(spark, vins[::step]))
        assert len(filtered_df.collect()) == 25 * len(vins[::step])
        scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value() / len(history_rows)

    assert (
        measure_scan_fraction(2000)
        < 0.01
        < measure_scan_fraction(100)
        < 0.2
        < measure_scan_fraction(10)
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_bucketed_joins_with_vehicle_info_avoid_shuffle(spark, bucketed, odd_dir):
    def join_model_columns(source):
        history_df, vehicle_info_df = (
            read_table(spark, source, t) for t in ("soc_history", "vehicle_info")
        )
        recent_df = suspects.summarize_recent_activity(
            history_df, date(2025, 6, 30), SuspectRule()
        )
        return with_model_columns(recent_df, vehicle_info_df), with_model_columns(
            history_df.drop("car_type"), vehicle_info_df, "inner"
        )

    for joined_df, expected_df in zip(
        join_model_columns(bucketed), join_model_columns(odd_dir)
    ):
        plan = executed_plan(joined_df)
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert assert_same_table(joined_df, expected_df) > 0


@pytest.mark.usefixtures("nothing_is_small")
def test_timelines_shuffle_only_the_vin_list(spark, bucketed):
    input_dfs = (read_table(spark, bucketed, name) for name in review.CASE_TABLES)
    timelines_df = build_vehicle_timelines(
        create_vin_df(spark, ["TESTVEHICLE000001"]), *input_dfs, "20250620"
    )
    assert [
        columns.count("#") for columns in shuffled_columns(executed_plan(timelines_df))
    ] == [1]


def test_weekly_screen_runs_on_bucketed_tables(spark, bucketed, odd_dir):
    assert_same_table(
        weekly.soc_car_filter(spark, bucketed), run_sql(odd_dir, SOC_CAR_FILTER)
    )


def test_case_file_tracks_pack_changes_and_syncs_only_changed_inputs(spark, tmp_path):
    vin = "it's ${odd} \\"
    database = ensure_database(spark, None)
    pack_code_by_pt = {"20250601": "K1", "20250620": None, "20250629": "K2"}
    data_dir = write_tables(
        tmp_path,
        soc_history=[
            make_history_row(vin, age, delta_soc=[None, 2.0, 2.0]) for age in (40, 1, 1)
        ],
        temp_history=[make_history_row("B", 0, avg1=50.0)],
        vehicle_info=[
            {"vin": vin, "pt": pt, "pack_code": code}
            for pt, code in pack_code_by_pt.items()
        ],
    )
    assert (
        review.suspect_case_files(spark, data_dir, None, [vin], database, 2).count()
        == 2
    )
    initial_files = list_table_files(spark, f"{database}.soc_history")

    write_tables(
        tmp_path, "1", temp_history=[make_history_row(vin, 0, avg2=-3.0, avg3=3.0)]
    )
    timeline_df = review.suspect_case_files(
        spark, data_dir, data_dir, [vin, "unknown"], database
    )
    assert collect_sorted(
        timeline_df.drop("vin", "mileage", "car_type", "pkg_type")
    ) == [
        (date(2025, 5, 20), 2, 2.0, None, None, None, None),
        (date(2025, 6, 28), 2, 2.0, None, None, "K1", False),
        (date(2025, 6, 29), None, None, 2, -3.0, "K2", True),
    ]
    assert list_table_files(spark, f"{database}.soc_history") == initial_files
    lines = "".join(
        file.read_text() for file in tmp_path.glob("case_files-*/part-*")
    ).splitlines()
    assert [json.loads(line)["vin"] for line in lines] == [vin] * 3


@pytest.fixture
def copy_after(spark, tmp_path):
    """Write a history partition, sync the bucketed table, and return its latest date and files."""
    database = ensure_database(spark, None)
    data_dir = str(tmp_path)

    def write_and_sync(age: int, mode: str = "append") -> tuple[date, set]:
        history_rows = [
            make_history_row(vin, age, delta_soc=[1.0], car_type="van") for vin in "AB"
        ]
        history_df = spark.createDataFrame(
            history_rows, TABLE_SCHEMAS["soc_history"]
        ).coalesce(1)
        history_df.write.parquet(
            f"{data_dir}/soc_history.parquet", mode, partitionBy=["pt", "car_type"]
        )
        latest_date = sync_bucketed_table(
            spark, data_dir, "soc_history", database, 1, appends_per_copy=2
        )
        bucketed_df = read_table(spark, f"catalog:{database}", "soc_history")
        assert_same_table(
            bucketed_df,
            read_table(spark, data_dir, "soc_history").select(bucketed_df.columns),
        )
        return latest_date, list_table_files(spark, f"{database}.soc_history")

    return write_and_sync


def test_sync_appends_new_days_until_compaction(copy_after):
    (_, first_files), (_, second_files), (latest_date, third_files) = (
        copy_after(2),
        copy_after(1),
        copy_after(9),
    )
    assert first_files < second_files < third_files and latest_date == date(2025, 6, 28)
    latest_date, compacted_files = copy_after(0)
    assert len(compacted_files) == 1 and latest_date == date(2025, 6, 29)


def test_failed_sync_or_removed_file_triggers_full_refresh(copy_after, monkeypatch):
    def insert_then_fail(*args, **kwargs):
        original_insert(*args, **kwargs)
        raise ConnectionError

    original_insert = vehicle_tables._insert
    copy_after(2)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(vehicle_tables, "_insert", insert_then_fail)
        copy_after(1)
    assert len(copy_after(0)[1]) == 1
    assert copy_after(5, mode="overwrite")[0] == date(2025, 6, 24)


def test_older_snapshot_partitions_are_pruned(spark, odd_dir):
    database = ensure_database(spark, None)
    for name in ("vehicle_info", "vehicle_locations"):
        read_table(spark, odd_dir, name).write.saveAsTable(
            f"{database}.{name}", partitionBy="pt"
        )
    spark.sql(f"ALTER TABLE {database}.vehicle_info ADD PARTITION (pt = '20990101')")
    for file in list_table_files(spark, f"{database}.vehicle_info"):
        if file.parent.name != "pt=20250620":
            # Corrupt the file so that any attempt to read it fails.
            file.write_text("no Parquet")
    assert latest_load_day(spark, f"catalog:{database}", "vehicle_info") == date(
        2025, 6, 20
    )
    snapshot_df = fleet.latest_snapshot(spark, f"catalog:{database}")
    assert assert_same_table(snapshot_df, run_sql(odd_dir, LATEST_SNAPSHOT)) > 0
