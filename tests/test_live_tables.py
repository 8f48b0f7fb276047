"""Tests for live catalog tables: read isolation, storage retention and out-of-order loads."""

import threading
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pytest

from celldrift.plans.upkeep import daily_load_run, weekly_load_run
from celldrift.plans.upkeep_sql import LIVE_TABLES
from celldrift.rules import DriftRules
from celldrift.sources import metastore
from celldrift.sources.catalog import ensure_database
from celldrift.stores.live_tables import LiveTable, MaintenancePolicy
from tests import rows
from tests.compare import assert_same_table, list_data_files, collect_sorted, run_sql
from tests.rows import (
    NOON,
    make_cell_history,
    make_frame,
    make_history_row,
    write_tables,
)


@pytest.fixture
def database(spark) -> str:
    return ensure_database(spark, None)


@pytest.fixture
def day(spark):
    """Return a factory for one daily partition with a constant value and keys from ``first_key``."""

    def make_partition(pt: int, value: int, num_rows: int = 1, first_key: int = 0):
        keys_df = spark.range(
            first_key, first_key + num_rows, numPartitions=min(num_rows, 4)
        )
        return keys_df.selectExpr("id AS key", f"{value} AS value", f"'{pt}' AS pt")

    return make_partition


def get_storage_path(table: LiveTable) -> Path:
    return Path(
        metastore.get_location(table.spark, table.versions_name).removeprefix("file:")
    )


def test_partition_overwrite_is_atomic_for_concurrent_readers(spark, database, day):
    table = LiveTable(day(1, 0), database, "t")
    done = threading.Event()
    table.replace(day(1, 0, 500).union(day(2, 0, 500)))
    snapshot_rdd = table.read().rdd
    snapshot_rdd.getNumPartitions()

    def poll_table() -> set:
        session, seen = spark.newSession(), set()
        while not done.is_set():
            seen |= set(
                collect_sorted(session.table(table.name).groupBy("pt", "value").count())
            )
        return seen

    with ThreadPoolExecutor(2) as pool:
        readers = [pool.submit(poll_table) for _ in range(2)]
        try:
            table.replace(day(1, 1, 500))
            assert {row.value for row in snapshot_rdd.collect()} == {0}
            for value in (2, 3, 4):
                table.replace(day(1, value, 500))
        finally:
            done.set()
    seen = set.union(*(reader.result() for reader in readers))
    assert {row_count for _, _, row_count in seen} == {500} and len(seen) > 3
    assert (
        len(list(get_storage_path(table).glob("*/pt=1")))
        == 1 + MaintenancePolicy.kept_versions
    )


def test_write_that_fails_before_commit_is_never_visible(database, day, monkeypatch):
    table = LiveTable(
        day(1, 0), database, "t", upkeep=MaintenancePolicy(kept_versions=1)
    )
    table.replace(day(1, 0))
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(LiveTable, "_switch", None)
        table.replace(day(1, 7).union(day(2, 7)))
    assert collect_sorted(table.read()) == [(0, 0, "1")]
    table.replace(day(1, 1))
    assert collect_sorted(table.spark.table(table.versions_name), "value") == [
        (0,),
        (1,),
    ]


def test_retention_deletes_expired_partitions_and_leaves_others_untouched(
    database, day
):
    table = LiveTable(day(1, 0), database, "t", keep_days=2)
    table.replace(day(1, 0).union(day(2, 0)))
    table.replace(day(1, 1))
    retained_files = list_data_files(get_storage_path(table) / "version=1/pt=2")
    table.replace(day(3, 0).union(day(0, 0)))
    assert collect_sorted(table.read(), "pt") == [("2",), ("3",)]
    assert {path.name for path in get_storage_path(table).glob("*/pt=*")} == {
        "pt=2",
        "pt=3",
    }
    assert retained_files and retained_files < list_data_files(get_storage_path(table))


def test_repeated_appends_are_compacted_without_changing_rows(database, day):
    table = LiveTable(
        day(1, 0), database, "t", upkeep=MaintenancePolicy(kept_versions=0)
    )
    for key in range(100):
        table.append_missing(day(1, key, num_rows=2, first_key=key), ["key"])
        assert len(list_data_files(get_storage_path(table))) < 6
    assert collect_sorted(table.read(), "key", "value") == [
        (key, max(key - 1, 0)) for key in range(101)
    ]


def test_compaction_respects_target_file_size(database, day):
    table = LiveTable(
        day(1, 0), database, "t", upkeep=MaintenancePolicy(spare_files=99)
    )
    for batch in range(6):
        table.append_missing(day(1, 0, num_rows=5000, first_key=5000 * batch), ["key"])
    total_bytes = sum(
        file.stat().st_size for file in list_data_files(get_storage_path(table))
    )
    LiveTable(
        day(1, 0), database, "t", upkeep=MaintenancePolicy(total_bytes // 3 + 1, 0)
    ).compact(["1"])
    assert (
        len(list_data_files(get_storage_path(table) / "version=2")) == 3
        and table.read().count() == 30_000
    )


def test_rejects_existing_table_not_created_by_this_job(database, day):
    day(1, 0).write.saveAsTable(f"{database}.t", partitionBy="pt")
    with pytest.raises(ValueError, match="not made by this job"):
        LiveTable(day(1, 0), database, "t", keep_days=1)


def test_daily_loads_are_idempotent_and_order_independent(spark, tmp_path):
    def make_rest_frames(vin, day_offset, **overrides):
        return [
            make_frame(vin, 10 * n, NOON + timedelta(day_offset), **overrides)
            for n in range(10)
        ]

    undervoltage = {"vol_units": [2400] * 96}
    frames = (
        make_rest_frames("A", -2, car_type=None)
        + make_rest_frames("A", 0)
        + make_rest_frames("F", 0, **undervoltage)
        + make_rest_frames("A", -9)
    )
    car_types = {"B": None, "C": "", "D": "A"}
    history = [
        make_history_row(v, age, car_type=t)
        for v, t in car_types.items()
        for age in (0, 0, 1, 2)
    ]
    input_dir = write_tables(
        tmp_path,
        frames=frames + make_rest_frames("F", -9, **undervoltage),
        raw_frames=map(rows.as_raw, frames),
        soc_history=history,
        temp_history=history,
        pack_models=rows.PACK_MODELS,
        ocv_curves=rows.OCV_CURVES,
    )

    def load(days, **options):
        return daily_load_run(spark, input_dir, "order", days, keep_days=3, **options)

    alarms_only_df = load(["20250701"], daily_jobs=["alarm"]).filter("pt = '20250701'")
    assert collect_sorted(alarms_only_df, "target") == [("alarm",)]
    load(["20250701", "20250629"])
    result_df = load(["20250629", "20250622"])
    assert (
        assert_same_table(
            result_df, run_sql(input_dir, LIVE_TABLES.replace("<= 90", "<= 3"))
        )
        == 14
    )
    with pytest.raises(ValueError, match="weekly"):
        load(None, daily_jobs=["weekly"])


def test_run_can_be_overwritten_with_empty_data_and_rolled_back(database, day):
    table = LiveTable(day(1, 0), database, "t")
    table.replace_run(day(1, 5), "2025-06-23")
    table.replace_run(day(1, 6), "2025-06-30")
    assert table.replace_run(day(1, 7).limit(0), "2025-06-30").count() == 0
    table.roll_back("2025-06-30")
    assert collect_sorted(table.read(), "value", "pt") == [
        (5, "20250623"),
        (6, "20250630"),
    ]
    with pytest.raises(ValueError, match="no earlier version"):
        table.roll_back("2025-06-30")
    assert collect_sorted(table.replace_run(day(1, 8), "2025-06-30"), "value") == [(8,)]
    table.roll_back("2025-06-30")
    assert collect_sorted(table.read(), "value") == [(5,), (6,)]


def test_weekly_run_screens_live_partitions_and_preserves_other_runs(
    spark, database, tmp_path
):
    input_dir = write_tables(
        tmp_path,
        soc_history=make_cell_history("A", [12.0] * 3),
        vehicle_info=[],
        vehicle_locations=[],
    )

    def run_weekly_load(**options):
        notices_df = weekly_load_run(
            spark, input_dir, database, weekly_jobs=["soc"], **options
        )
        return collect_sorted(notices_df, "pt", "vin")

    assert run_weekly_load() == [("20250630", "A")]
    features_df = spark.table(f"{database}.soc")
    next_day_exprs = "'B' AS vin", "DATE '2025-06-30' AS stat_date", "'20250630' AS pt"
    next_day_df = features_df.filter("pt = '20250629'").drop("vin", "stat_date", "pt")
    LiveTable(features_df, database, "soc").replace(
        next_day_df.selectExpr("*", *next_day_exprs)
    )
    assert run_weekly_load() == [("20250701", "A"), ("20250701", "B")]
    assert run_weekly_load(soc_rules=DriftRules(warn_limit=50, peak_limit=50)) == []
    assert collect_sorted(spark.table(f"{database}.soc_details"), "pt", "vin") == [
        ("20250630", "A")
    ]
    assert not spark.catalog.tableExists(f"{database}.temp")


def test_weekly_run_on_empty_histories_publishes_nothing(spark, database, tmp_path):
    empty_tables = dict.fromkeys(
        ["soc_history", "temp_history", "vehicle_info", "vehicle_locations"], []
    )
    assert (
        weekly_load_run(spark, write_tables(tmp_path, **empty_tables), database).count()
        == 0
    )
    assert metastore.list_partitions(spark, f"{database}.soc_notices") == []
