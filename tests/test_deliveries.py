"""Test that incremental exports, applied in order, reproduce the table with no duplicate changes."""

from datetime import timedelta

import pytest

from celldrift.plans import resistance
from celldrift.plans.resistance_sql import RESISTANCE_FEATURE_DAILY
from celldrift.sources.landing import LoadLog
from celldrift.stores.deliveries import IncrementalExport
from tests.compare import assert_same_table, collect_sorted, run_sql
from tests.rows import NOON, make_driving_records, make_frame, write_tables


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that exports arrays by key and returns the written rows by directory name."""

    def run(**cells_by_key: list | None) -> dict[str, list[tuple]]:
        def capture_write(changes_df, path):
            rows_by_dir[path.rsplit("/", 1)[1]] = collect_sorted(
                changes_df, "key", "change", "cells"
            )

        df = spark.createDataFrame(
            [*cells_by_key.items()], "key string, cells array<int>"
        )
        rows_by_dir = {}
        IncrementalExport(spark, f"{tmp_path}/out", ["key"]).deliver(
            df.coalesce(1), capture_write
        )
        return rows_by_dir

    return run


def test_exports_only_changed_rows(deliver):
    assert deliver() == {}
    assert len(deliver(a=[1, None], b=None, c=[3])["delivery=1"]) == 3
    assert deliver(a=[1, None], b=None, c=[3]) == {}
    assert deliver(a=[None, 1], b=None, d=[]) == {
        "delivery=2": [
            ("a", "revised", [None, 1]),
            ("c", "withdrawn", None),
            ("d", "new", []),
        ]
    }


def test_interrupted_export_is_retried_with_same_delivery_number(deliver, monkeypatch):
    deliver(a=[1])
    with monkeypatch.context() as patch:
        patch.setattr(LoadLog, "record", lambda log, load: None)
        deliver(a=[2])
    assert deliver(a=[2], b=[3]) == {
        "delivery=2": [("a", "revised", [2]), ("b", "new", [3])]
    }


def test_late_arriving_file_retracts_day_with_only_duplicate_readings(spark, tmp_path):
    def make_daily_records(vin: str, age_days: int) -> list[dict]:
        return make_driving_records(
            vin, (0.5, 0.75, 0.5), [11] * 101, NOON - timedelta(age_days)
        )

    def update_and_verify(part: str, **tables) -> None:
        data_dir = write_tables(tmp_path, part, **tables)
        history_df = resistance.resistance_feature_update(
            spark, data_dir, f"{data_dir}/out"
        )
        assert (
            assert_same_table(history_df, run_sql(data_dir, RESISTANCE_FEATURE_DAILY))
            == 2
        )

    valid_range = {"declare_type": "N1", "kind": "resistance", "lo": 0.3, "hi": 0.9}
    tables = {
        "vehicle_info": [make_frame(vin, 0) for vin in "AB"],
        "model_ranges": [valid_range],
    }
    update_and_verify(
        "0",
        frame_records=make_daily_records("A", 0) + make_daily_records("B", 0),
        **tables,
    )
    update_and_verify("1", frame_records=make_daily_records("A", 91))
    exported_df = spark.read.csv(f"{tmp_path}/out/resistance_deliveries", header=True)
    assert collect_sorted(
        exported_df, "delivery", "vin", "stat_date", "change", "U2"
    ) == [
        (1, "A", "2025-07-01", "new", "0.25"),
        (1, "B", "2025-07-01", "new", "0.25"),
        (2, "A", "2025-04-01", "new", "0.25"),
        (2, "A", "2025-07-01", "withdrawn", None),
    ]
