"""Tests for batch job output, rerun idempotency and resuming after a failure."""

import functools
from datetime import timedelta

import pytest

from celldrift.plans import (
    alarms,
    chains,
    daily,
    fleet,
    history,
    ingest,
    resistance,
    weekly,
)
from celldrift.plans.chains_sql import WEEKLY_SOC_RUN
from celldrift.plans.fleet_sql import PACK_SWAP_HISTORY
from celldrift.plans.weekly_sql import WARNING_FEED
from celldrift.rules import DriftRules
from celldrift.sources import storage
from tests import rows
from tests.compare import assert_same_table, list_data_files, collect_sorted, run_sql
from tests.rows import NOON, make_cell_history, make_frame, write_tables

MODEL_TABLES = {"pack_models": rows.PACK_MODELS, "ocv_curves": rows.OCV_CURVES}


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


def rest(vin, day, **overrides):
    return [
        make_frame(vin, 10 * index, NOON + timedelta(days=day), **overrides)
        for index in range(10)
    ]


def test_feature_rerun_overwrites_only_its_output_partitions(spark, tmp_path, out):
    frames = rest("A", 0) + rest("A", 1) + rest("B", 1, car_type=None)
    daily.soc_feature_daily(
        spark, write_tables(tmp_path / "a", frames=frames, **MODEL_TABLES), out
    )
    corrected_dir = write_tables(
        tmp_path / "b", frames=rest("C", 0) + rest("C", 1), **MODEL_TABLES
    )
    daily.soc_feature_daily(spark, corrected_dir, out, load_days=["2025-07-02"])
    assert collect_sorted(
        spark.read.parquet(f"{out}/soc_features"), "vin", "pt", "car_type"
    ) == [
        ("A", 20250701, "A"),
        ("B", 20250702, None),
        ("C", 20250702, "A"),
    ]


def test_alarm_append_is_idempotent_and_skips_days_without_alarms(spark, tmp_path, out):
    undervoltage = {"vol_units": [2400] * 96}
    input_dir = write_tables(
        tmp_path, frames=rest("A", 0, **undervoltage) + rest("A", 1), **MODEL_TABLES
    )
    assert alarms.pack_voltage_alarm(spark, input_dir, out, ["20250702"]).count() == 0
    assert not list_data_files(out)
    alarms.pack_voltage_alarm(spark, input_dir, out)
    files_before = list_data_files(out)
    write_tables(tmp_path, part="more", frames=rest("B", 0, **undervoltage))
    alarms.pack_voltage_alarm(spark, input_dir, out)
    assert files_before < list_data_files(out)
    assert collect_sorted(spark.read.parquet(f"{out}/pack_warnings"), "vin") == [
        ("A",),
        ("B",),
    ]


def test_frame_leaves_quarantine_once_vehicle_is_registered(spark, tmp_path, out):
    frames = [make_frame("A", 0), make_frame("A", 1, sending_time="", pt="20250702")]
    input_dir = write_tables(
        tmp_path, raw_frames=map(rows.as_raw, frames), vehicle_info=[]
    )

    def read_quarantine_reasons():
        return collect_sorted(spark.read.parquet(f"{out}/unplaced_frames"), "reason")

    assert ingest.curate_frames(spark, input_dir, out).count() == 0
    assert read_quarantine_reasons() == [("invalid_time",), ("unknown_pack",)]
    write_tables(tmp_path, part="more", vehicle_info=frames[:1])
    assert ingest.curate_frames(spark, input_dir, out, ["20250701"]).count() == 1
    assert read_quarantine_reasons() == [("invalid_time",)]


def test_backfill_rewrites_only_affected_days_and_preserves_late_frames(
    spark, tmp_path, out
):
    late_frames = [make_frame("B", 0, pt="20250708"), make_frame("B", 1, pt="20250709")]
    input_dir = write_tables(
        tmp_path, frames=rest("A", 0) + rest("A", 1) + late_frames * 2
    )
    ingest.late_frame_backfill(spark, input_dir, out, ["20250701", "20250702"])
    second_day_files = list_data_files(
        f"{out}/frames_by_sending_day/stat_date=2025-07-02"
    )
    ingest.late_frame_backfill(spark, input_dir, out)
    daily_stats_df = ingest.late_frame_backfill(spark, input_dir, out, ["20250701"])
    assert [row[1:] for row in collect_sorted(daily_stats_df)] == [
        (11, 1, 1, 7),
        (10, 0, 0, 0),
    ]
    assert (
        list_data_files(f"{out}/frames_by_sending_day/stat_date=2025-07-02")
        == second_day_files
    )
    assert collect_sorted(spark.read.parquet(f"{out}/misdated_frames"), "reason") == [
        ("too_late",)
    ]


def test_json_decoding_is_idempotent(spark, tmp_path, out):
    # The second record is synthetic and deliberately malformed.
    records = [rows.as_record(make_frame("A", 0)), {"rowkey": "B", "json_text": "PING"}]
    input_dir = write_tables(tmp_path, frame_records=records)
    ingest.json_frames(spark, input_dir, out)
    # Row keys that are already stored are not parsed again, even if their payload changed.
    write_tables(
        tmp_path, frame_records=[record | {"json_text": "{}"} for record in records]
    )
    assert collect_sorted(ingest.json_frames(spark, input_dir, out), "readable") == [
        (False,),
        (True,),
    ]
    assert collect_sorted(spark.read.parquet(f"{out}/unreadable_records")) == [
        ("B", "PING")
    ]


def test_resistance_csv_has_fixed_column_count_and_never_truncates_cells(
    spark, tmp_path, out
):
    resistances_by_vin = {
        "A": [0.5, 0.75, 0.5],
        "B": [0.5] * 4 + [0.25],
        "C": [0.5] * 7,
    }
    input_dir = write_tables(
        tmp_path,
        frame_records=[
            record
            for vin, resistances in resistances_by_vin.items()
            for day in (0, 1)
            for record in rows.make_driving_records(
                vin, resistances, [11] * 101, NOON + timedelta(day)
            )
        ],
        vehicle_info=[make_frame(vin, 0) for vin in resistances_by_vin],
        model_ranges=[
            {"declare_type": "N1", "kind": "resistance", "lo": 0.3, "hi": 0.9}
        ],
    )
    export_features = functools.partial(
        resistance.resistance_feature_daily,
        spark,
        input_dir,
        out,
        stop_time="2025-07-02 00:00:00",
    )
    export_features(vins=["a"], cell_columns=6)
    export_features(vins=["B"])
    with pytest.raises(ValueError, match="7 cells"):
        export_features(vins=["C"])
    csv_df = spark.read.csv(
        f"{out}/resistance_features_csv", header=True, enforceSchema=False
    )
    assert [(*row[:2], *row[5:]) for row in collect_sorted(csv_df)] == [
        ("A", "2025-07-01", "0.0", "0.25", "0.0", None, None, None),
        ("B", "2025-07-01", "0.0", "0.0", "0.0", "0.0", "-0.25", None),
    ]


def test_weekly_run_reads_only_prior_days_and_overwrites_only_its_partition(
    spark, tmp_path, out
):
    input_dir = write_tables(
        tmp_path / "a", soc_history=make_cell_history("A", [12.0, 12.0, 12.0])
    )
    assert (
        weekly.soc_car_filter(spark, input_dir, out, run_day="2025-06-28").count() == 1
    )
    assert weekly.soc_car_filter(spark, input_dir, out).count() == 3
    corrected_dir = write_tables(
        tmp_path / "b", soc_history=make_cell_history("A", [1.0])
    )
    assert weekly.soc_car_filter(spark, corrected_dir, out).count() == 0
    assert collect_sorted(spark.read.parquet(f"{out}/soc_suspects"), "pt") == [
        (20250628,)
    ]


def test_warning_feed_reload_does_not_duplicate_any_source(spark, tmp_path, out):
    input_dir = write_tables(
        tmp_path,
        frames=rest("A", -1, vol_units=[2400] * 96)
        + rest("A", -2, vol_units=[4600] * 96),
        soc_history=make_cell_history("A", [12.0]),
        temp_history=[rows.make_history_row("A", 0, avg1=12.0)],
        vehicle_info=[make_frame("A", 0)],
        vehicle_locations=[],
        **MODEL_TABLES,
    )
    weekly.warning_feed(spark, input_dir, out)
    feed_df = weekly.warning_feed(spark, input_dir, out)
    assert assert_same_table(feed_df, run_sql(input_dir, WARNING_FEED)) == 4
    assert feed_df.select("pt").distinct().count() == 2


def test_weekly_pipeline_resumes_after_failure_at_each_stage(
    spark, tmp_path, out, monkeypatch
):
    input_dir = write_tables(
        tmp_path,
        frames=rest("A", 0) + rest("A", -2),
        soc_history=make_cell_history("A", [1.0, 2.0])
        + make_cell_history("B", [12.0, 40.0]),
        vehicle_info=[],
        vehicle_locations=[],
        **MODEL_TABLES,
    )
    original_write_note = storage.write_note
    completed_stages = []

    def write_marker_then_fail(session, path, text):
        original_write_note(session, path, text)
        completed_stages.append(path.rsplit("/", 1)[1])
        raise ConnectionError

    with monkeypatch.context() as patch:
        patch.setattr(storage, "write_note", write_marker_then_fail)
        for _ in range(5):
            with pytest.raises(ConnectionError):
                chains.weekly_soc_run(spark, input_dir, out)
    assert completed_stages == ["features", "seed", "history", "suspects", "warnings"]

    files_before = list_data_files(out)
    resumed_df = chains.weekly_soc_run(spark, input_dir, out)
    assert assert_same_table(resumed_df, run_sql(input_dir, WEEKLY_SOC_RUN)) == 2
    assert list_data_files(out) == files_before
    rerun_df = chains.weekly_soc_run(spark, input_dir, out, run_name="again")
    assert_same_table(rerun_df, run_sql(input_dir, WEEKLY_SOC_RUN))
    assert spark.read.parquet(f"{out}/soc_history").count() == 4


def test_weekly_pipeline_recomputes_when_load_days_rules_or_input_change(
    spark, tmp_path, out
):
    frames = rest("A", 0) + rest("B", 1)
    input_dir = write_tables(
        tmp_path, frames=frames, soc_history=[], vehicle_info=[], **MODEL_TABLES
    )

    def get_warned_vins(**options):
        return "".join(vin for (vin,) in collect_sorted(run_pipeline(**options), "vin"))

    run_pipeline = functools.partial(chains.weekly_soc_run, spark, input_dir, out)
    assert (
        get_warned_vins(load_days=["20250601"]) == ""
        and not (tmp_path / "out/soc_warnings").exists()
    )
    assert get_warned_vins(load_days=["20250702"]) == "B"
    assert get_warned_vins() == "AB"
    assert get_warned_vins(rules=DriftRules(peak_limit=50.0)) == ""
    assert get_warned_vins() == "AB"
    write_tables(tmp_path, part="more", frames=rest("C", 0))
    assert get_warned_vins() == "ABC"


def test_retention_drops_partitions_from_managed_copy_not_input(spark, tmp_path):
    soc_rows = make_cell_history("A", [1.0, 2.0, 3.0], ages=[200, 100, 0]) * 2
    input_dir = write_tables(tmp_path / "in", soc_history=soc_rows)
    input_files = list_data_files(input_dir)
    history.retain_last_partitions(spark, input_dir, str(tmp_path), keep=2)
    files_before = list_data_files(tmp_path)
    report_df = history.retain_last_partitions(spark, input_dir, str(tmp_path), keep=2)
    assert list_data_files(tmp_path) == files_before
    assert [row[1:] for row in collect_sorted(report_df)] == [
        (False, 2, 1),
        (True, 2, 1),
        (True, 2, 1),
    ]
    [copy_dir] = tmp_path.glob("retained_history-*")
    assert (
        collect_sorted(spark.read.parquet(str(copy_dir)), "pt")
        == [(20250321,)] * 2 + [(20250629,)] * 2
    )
    assert list_data_files(input_dir) == input_files


def test_partition_expiry_is_idempotent_and_preserves_retained_files(spark, out):
    managed_folder = storage.ManagedFolder(spark, out, "copy")
    spark.range(3).selectExpr("id", "id AS pt").write.parquet(
        managed_folder.path, "append", "pt"
    )
    retained_files = list_data_files(f"{managed_folder.path}/pt=2")
    assert history.expire_partitions(managed_folder, keep=1) == ["0", "1"]
    assert history.expire_partitions(managed_folder, keep=1) == []
    assert list_data_files(managed_folder.path) == retained_files


def test_pack_periods_are_independent_of_snapshot_merge_order(
    spark, odd_tables, tmp_path, out
):
    input_dir = write_tables(tmp_path, soc_history=odd_tables["soc_history"])
    vehicle_rows = odd_tables["vehicle_info"]
    arrival_order = ["20250401", "20250620", "20250301", "20250517"]
    assert set(arrival_order) == {row["pt"] for row in vehicle_rows}
    for pt in arrival_order:
        write_tables(
            tmp_path,
            part=pt,
            vehicle_info=[row for row in vehicle_rows if row["pt"] == pt],
        )
        fleet.pack_swap_history(spark, input_dir, out)
    # Simulate the last merge completing without being recorded in the marker file.
    storage.write_note(
        spark, f"{out}/pack_periods.merged_snapshots", " ".join(arrival_order[:-1])
    )
    periods_df = fleet.pack_swap_history(spark, input_dir, out)
    assert_same_table(periods_df, run_sql(input_dir, PACK_SWAP_HISTORY))
