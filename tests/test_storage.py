"""Tests for Parquet tables, file exports and the shared storage folder."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from celldrift.plans import drift, history
from celldrift.sources import exports, storage
from celldrift.sources.sinks import ParquetTable
from celldrift.streaming import vehicles
from tests.compare import assert_same_table, list_data_files, collect_sorted

# Synthetic strings that naive serialization or partition directory naming would lose or corrupt.
EDGE_CASE_STRINGS = [None, "", " ", " a ", "007", "~", "a/b=c*", "车型 é"]
EDGE_CASE_STRINGS += ['"', '\\"', "\\N", "a,\r\nb", "#"]


@pytest.fixture
def make(spark):
    return lambda *rows: spark.createDataFrame(rows, "pt string, key int, value string")


@pytest.fixture
def table(make, tmp_path):
    initial_df = make(
        ("1", 1, "old"), ("1", 2, "old"), ("2", 3, "old"), ("3", 4, "old")
    )
    table = ParquetTable.like(initial_df, str(tmp_path / "table"), "pt")
    assert table.read().count() == 0
    table.replace_partitions(initial_df)
    return table


def test_replace_partitions_clears_covered_partitions_and_preserves_others(table, make):
    untouched_files = list_data_files(f"{table.path}/pt=3")
    table.replace_partitions(
        make(("1", 9, "new")), covering=make(("1", 0, ""), ("2", 0, ""))
    )
    assert collect_sorted(table.read()) == [("1", 9, "new"), ("3", 4, "old")]
    assert list_data_files(f"{table.path}/pt=3") == untouched_files


def test_append_missing_inserts_only_new_keys_without_rewriting_files(table, make):
    files_before = list_data_files(table.path)
    table.append_missing(make(("1", 1, "new"), ("1", 5, "new")), ["key"])
    assert collect_sorted(table.read().filter("value = 'new'")) == [("1", 5, "new")]
    assert files_before < list_data_files(table.path)


def test_append_does_not_commit_temporary_files_from_killed_job(table, make):
    new_df = make(("1", 5, "new"))
    new_df.drop("pt").write.parquet(
        f"{table.path}/_temporary/0/task_1_0001_m_000000/pt=1"
    )
    table.append_missing(new_df, ["key"])
    assert table.read().filter("key = 5").count() == 1


def test_upsert_updates_inserts_and_deletes(table, make):
    updates_df = make(("1", 1, "new"), ("4", 5, "new"))
    table.upsert(updates_df, ["key"], superseded=updates_df.union(make(("2", 3, ""))))
    assert collect_sorted(table.read(), "key", "value") == [
        (1, "new"),
        (2, "old"),
        (4, "old"),
        (5, "new"),
    ]


def test_upsert_retry_after_mid_write_failure_preserves_other_rows(
    table, make, monkeypatch
):
    def truncate_partition_then_fail(self, df, mode):
        df.limit(0).drop("pt").write.parquet(f"{self.path}/pt=1", mode="overwrite")
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(ParquetTable, "_write", truncate_partition_then_fail)
        table.upsert(make(("1", 1, "new")), ["key"])
    table.upsert(make(("1", 1, "new")), ["key"])
    assert collect_sorted(table.read().filter("pt = '1'")) == [
        ("1", 1, "new"),
        ("1", 2, "old"),
    ]


def test_edge_case_car_types_map_to_distinct_partitions(spark, tmp_path):
    df = spark.createDataFrame(
        list(enumerate(EDGE_CASE_STRINGS)), "key int, car_type string"
    )
    table = ParquetTable.like(df, str(tmp_path / "table"), "car_type")
    table.replace_partitions(df)
    table.replace_partitions(df.filter("car_type = ''"))
    assert_same_table(table.read(), df)
    table.append_missing(df, ["key"])
    assert_same_table(table.read(), df)


def test_csv_and_json_lines_round_trip_losslessly(spark, tmp_path):
    numbers = [0.1 + 0.2, None, 5e-324, -1.7976931348623157e308]
    df = spark.createDataFrame(
        [(text, key, numbers) for key, text in enumerate(EDGE_CASE_STRINGS)],
        "text string, key int, numbers array<double>",
    )
    wide_df = exports.with_cell_columns(df, "numbers", 4)
    exports.append_csv(wide_df, f"{tmp_path}/csv")
    csv_df = exports.read_csv(spark, f"{tmp_path}/csv", wide_df.schema)
    assert collect_sorted(
        exports.with_cell_array(csv_df, "numbers", 4)
    ) == collect_sorted(df)
    exports.append_json_lines(df, f"{tmp_path}/json")
    assert collect_sorted(
        exports.read_json_lines(spark, f"{tmp_path}/json", df.schema)
    ) == collect_sorted(df)


def test_outlier_cells_reads_user_supplied_json_file(spark, tmp_path):
    json_path = tmp_path / "vehicle.json"
    json_path.write_text(
        '{"vin": "A", "stat_date": "2025-06-01", "delta_soc": [null, 1.5, 0.5]}\n'
    )
    outliers_df = history.outlier_cells(spark, str(tmp_path), json_dir=str(json_path))
    assert collect_sorted(outliers_df, "cell", "deviation", "reason") == [
        (2, 1.5, "largest_mean")
    ]


def test_jobs_can_read_catalog_tables(spark, odd_dir, tmp_path):
    spark.sql(f"CREATE DATABASE fleet LOCATION '{tmp_path}'")
    history_df = spark.read.parquet(f"{odd_dir}/soc_history.parquet")
    history_df.selectExpr("1 AS unrelated", "*").write.saveAsTable("fleet.soc_history")
    for job in (
        drift.bad_cells,
        history.retain_last_partitions,
        vehicles.stream_suspect_watchlist,
    ):
        assert assert_same_table(job(spark, "catalog:fleet"), job(spark, odd_dir)) > 0


def test_outputs_and_checkpoints_default_to_session_shared_folder(spark):
    shared_dir = spark.conf.get(storage.CHECKPOINT_SETTING)
    assert storage.resolve_output_folder(spark, None).startswith(shared_dir)
    assert storage.checkpoint(spark.range(3)).count() == 3
    assert shared_dir in spark.sparkContext.getCheckpointDir()


def test_shared_folder_is_required_except_in_local_mode():
    def make_fake_session(master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf={}, sparkContext=context)

    assert Path(
        storage.get_shared_folder(make_fake_session("local[2]")).removeprefix("file://")
    ).is_dir()
    with pytest.raises(RuntimeError, match=storage.CHECKPOINT_SETTING):
        storage.get_shared_folder(make_fake_session("yarn"))
