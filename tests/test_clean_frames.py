"""Test that incremental record loads match a single full load, even after an interruption."""

import shutil
from datetime import date, timedelta
from itertools import count

import pytest

from celldrift.plans import loading, resistance
from celldrift.plans.loading_sql import CLEAN_FRAMES
from celldrift.plans.resistance_sql import RESISTANCE_CAR_FILTER
from celldrift.sources.landing import LoadLog
from celldrift.sources.layout import CompactionPolicy
from celldrift.sources.sinks import ParquetTable
from celldrift.stores import clean_frames
from celldrift.stores.clean_frames import CleanFrames
from tests.compare import assert_same_table, list_data_files, collect_sorted, run_sql
from tests.rows import NOON, as_record, make_driving_records, make_frame, write_tables


def record(vin: str, day: int, reading: int, second: int = 0) -> dict:
    return as_record(
        make_frame(vin, second, NOON + timedelta(day), bir=reading, mileage=float(day))
    )


@pytest.fixture
def store(spark, tmp_path):
    return CleanFrames(
        spark, f"{tmp_path}/out/clean_frames", sizing=CompactionPolicy(spare_files=1)
    )


@pytest.fixture
def deliver(store, tmp_path):
    part_ids = count()

    def write_and_load(*records):
        write_tables(tmp_path, part=f"[{next(part_ids)}] x", frame_records=records)
        store.load(f"{tmp_path}/frame_records.parquet")
        return collect_sorted(
            store.spark.read.parquet(store.frames.path), "vin", "dropped", "mileage"
        )

    return write_and_load


@pytest.mark.usefixtures("nothing_is_small")
def test_overlapping_batches_loaded_newest_first_match_full_load(
    spark, odd_tables, tmp_path
):
    stale_records = [
        record("Z", day, day // 3, second) for day in range(7) for second in (0, 10)
    ]
    records = sorted(
        [*odd_tables["frame_records"], *stale_records], key=lambda r: r["rowkey"][-6:]
    )
    for part, batch in enumerate([records[-5:], records[600:-3], records[:700]]):
        data_dir = write_tables(tmp_path, part=str(part), frame_records=batch)
        loaded_df = loading.incremental_record_load(
            spark, data_dir, f"{data_dir}/out", vin_buckets=2
        )
    full_load_dir = write_tables(tmp_path / "whole", frame_records=records)
    assert assert_same_table(loaded_df, run_sql(full_load_dir, CLEAN_FRAMES)) > 1000


def test_late_arriving_original_replaces_duplicate_in_another_partition(
    store, deliver, monkeypatch
):
    duplicate = record("A", 9, reading=1)
    assert deliver(duplicate, duplicate, record("B", 5, reading=1)) == [
        ("A", 0, 9.0),
        ("B", 0, 5.0),
    ]
    unaffected_files = list_data_files(f"{store.frames.path}/stat_date=2025-07-06")
    decode_inputs = []
    original_decode = clean_frames.decode_frames
    monkeypatch.setattr(
        clean_frames,
        "decode_frames",
        lambda df: decode_inputs.append(df) or original_decode(df),
    )

    assert deliver(record("A", 400, reading=1), duplicate) == [
        ("A", 1, 9.0),
        ("B", 0, 5.0),
    ]
    assert deliver(record("A", 0, reading=1)) == [("A", 2, 0.0), ("B", 0, 5.0)]
    assert collect_sorted(
        store.changed_days(), "load", "vin", "stat_date", "gained", "lost"
    ) == [
        (1, "A", date(2025, 7, 10), 1, 0),
        (1, "B", date(2025, 7, 6), 1, 0),
        (3, "A", date(2025, 7, 1), 1, 0),
        (3, "A", date(2025, 7, 10), 0, 1),
    ]
    assert [df.count() for df in decode_inputs] == [2, 1]
    assert collect_sorted(store.loaded_files(), "load") == [(1,), (2,), (3,)]
    assert (
        list_data_files(f"{store.frames.path}/stat_date=2025-07-06") == unaffected_files
    )
    assert len(list_data_files(f"{store.frames.path}.readings")) <= 2


def test_compacts_small_files_after_repeated_loads_into_one_partition(store, deliver):
    for second in range(3):
        loaded_rows = deliver(record("A", 0, reading=second, second=second))
    assert (
        loaded_rows == [("A", 0, 0.0)] * 3
        and len(list_data_files(store.frames.path)) == 1
    )


def test_deduplicates_readings_after_source_files_are_archived(
    store, deliver, tmp_path
):
    deliver(record("A", 0, reading=1))
    files_before = list_data_files(tmp_path / "out")
    store.load(f"{tmp_path}/frame_records.parquet")
    assert list_data_files(tmp_path / "out") == files_before and store.log.last() == 1
    shutil.move(tmp_path / "frame_records.parquet", tmp_path / "archive")
    assert deliver(record("A", 1, reading=1)) == [("A", 1, 0.0)]


@pytest.mark.parametrize(
    ("owner", "step"),
    [(LoadLog, "record"), (ParquetTable, "_publish_staged"), (ParquetTable, "compact")],
    ids=["after decoding", "within a rewrite", "after the last write"],
)
def test_interrupted_load_is_recovered_by_next_load(
    store, deliver, monkeypatch, owner, step
):
    def raise_connection_error(*args):
        raise ConnectionError

    deliver(record("A", 5, reading=1))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(owner, step, raise_connection_error)
        deliver(record("A", 3, reading=1), record("A", 4, reading=2))
    assert deliver(record("A", 1, reading=1)) == [("A", 0, 4.0), ("A", 2, 1.0)]
    assert store.changed_days().selectExpr("sum(gained - lost)").first()[0] == 2


def test_incremental_resistance_filter_matches_full_recompute(spark, tmp_path):
    def make_weak_cell_records(
        vin: str, age_days: int, milliohms=(0.5, 0.75, 0.5)
    ) -> list[dict]:
        return make_driving_records(
            vin, milliohms, [11] * 101, NOON - timedelta(age_days)
        )

    def load_and_get_flagged_vins(part: str, **tables) -> str:
        data_dir = write_tables(tmp_path, part, **tables)
        flagged_df = resistance.resistance_car_filter(
            spark, data_dir, f"{data_dir}/out"
        )
        assert_same_table(flagged_df, run_sql(data_dir, RESISTANCE_CAR_FILTER))
        return "".join(vin for (vin,) in collect_sorted(flagged_df, "vin"))

    valid_range = {"declare_type": "N1", "kind": "resistance", "lo": 0.3, "hi": 0.9}
    first_batch = (
        make_weak_cell_records("A", 0)
        + make_weak_cell_records("B", 0, (1.0, 1.25, 1.0))
        + make_weak_cell_records("C", 0)
    )
    vehicle_info = [make_frame(vin, 0) for vin in "ABD"]
    tables = {"vehicle_info": vehicle_info, "model_ranges": [valid_range]}
    assert load_and_get_flagged_vins("0", frame_records=first_batch, **tables) == "A"
    # D's records arrive ten days late, and C is newly registered.
    late_batch = make_weak_cell_records("D", 10)
    assert (
        load_and_get_flagged_vins(
            "1", frame_records=late_batch, vehicle_info=[make_frame("C", 0)]
        )
        == "ACD"
    )
    # A's readings turn out to duplicate ones from three months earlier, and B's pack is now in range.
    wider_ranges = [valid_range | {"hi": 1.1}]
    assert (
        load_and_get_flagged_vins(
            "2",
            frame_records=make_weak_cell_records("A", 91),
            model_ranges=wider_ranges,
        )
        == "BCD"
    )
