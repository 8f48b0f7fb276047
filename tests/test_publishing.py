"""Tests for publishing one diagnosis to both warning tables, and for writing catalog tables."""

from contextlib import ExitStack
from datetime import timedelta

import pytest
from pyspark.errors import AnalysisException

from celldrift.plans import publishing
from celldrift.session import forced_setting
from celldrift.sources.sinks import publish_run
from celldrift.sources.storage import checkpoint
from tests import rows
from tests.compare import list_data_files, collect_sorted
from tests.rows import NOON, make_cell_history, make_frame, write_tables

EMPTY_VEHICLE_TABLES = {"vehicle_info": [], "vehicle_locations": []}


def test_vehicle_removed_from_stored_suspects_is_dropped_from_both_tables(
    spark, tmp_path
):
    history = (
        make_cell_history("A", [12.0])
        + make_cell_history("B", [12.0, 6.0])
        + make_cell_history("C", [25.0])
    )
    input_dir = write_tables(tmp_path, soc_history=history, **EMPTY_VEHICLE_TABLES)
    output_dir = f"{tmp_path}/out"
    published_df = publishing.soc_diagnosis_publish(spark, input_dir, output_dir)
    assert collect_sorted(
        published_df, "target", "vin", "level", "warn_level", "longitude"
    ) == [
        ("details", "A", 1, "中", None),
        ("details", "B", 4, "中", None),
        ("details", "C", 1, "高", None),
        ("warnings", "A", None, "中", "None"),
        ("warnings", "C", None, "高", "None"),
    ]
    remaining_df = checkpoint(
        spark.read.parquet(f"{output_dir}/soc_suspects").filter("vin = 'B'")
    )
    publish_run(remaining_df, f"{output_dir}/soc_suspects", "2025-06-30")
    republished_df = publishing.soc_diagnosis_publish(
        spark, input_dir, output_dir, screen=False
    )
    assert collect_sorted(republished_df, "target", "vin", "pt") == [
        ("details", "B", "20250630")
    ]
    with pytest.raises(AnalysisException, match="pt=20250707"):
        publishing.soc_diagnosis_publish(
            spark, input_dir, output_dir, "2025-07-07", screen=False
        )


def test_empty_history_publishes_nothing(spark, tmp_path):
    input_dir = write_tables(tmp_path, soc_history=[], **EMPTY_VEHICLE_TABLES)
    assert (
        publishing.soc_diagnosis_publish(spark, input_dir, f"{tmp_path}/out").collect()
        == []
    )
    assert not list_data_files(tmp_path / "out")


def test_catalog_publish_preserves_values_and_overwrites_only_loaded_partitions(
    spark, tmp_path
):
    def write_fleet(name, car_types, deviation):
        frames = [
            make_frame(
                f"{name}{n}", 10 * step, NOON + timedelta(day), car_type=car_type
            )
            for n, car_type in enumerate(car_types)
            for day in (0, 1)
            for step in range(5)
        ]
        frames += [
            make_frame("FLAT", step, vol_units=[2400] * 96) for step in range(10)
        ]
        return write_tables(
            tmp_path / name,
            frames=frames,
            raw_frames=[],
            soc_history=make_cell_history("A", [deviation] * 2),
            temp_history=[],
            pack_models=rows.PACK_MODELS,
            ocv_curves=rows.OCV_CURVES,
            **EMPTY_VEHICLE_TABLES,
        )

    def collect_table(table, *columns):
        return collect_sorted(
            spark.sql(f"SELECT * FROM service_desk.{table}"), *columns
        )

    edge_case_types = [" a/b=c% ", "007", "车型", None]
    publishing.catalog_publish(
        spark,
        write_fleet("old", edge_case_types, 12.0),
        "service_desk",
        None,
        "20250629",
    )
    publishing.catalog_publish(spark, f"{tmp_path}/old", "service_desk", ["20250702"])
    inventory_df = publishing.catalog_publish(
        spark, write_fleet("new", ["007"], 1.0), "service_desk", ["20250701"]
    )
    old_rows = [(f"old{n}", car_type) for n, car_type in enumerate(edge_case_types)]
    assert collect_table("soc_feature_daily", "pt", "vin", "car_type") == [
        *(("20250701", *row) for row in [("new0", "007"), old_rows[0], *old_rows[2:]]),
        *(("20250702", *row) for row in old_rows),
    ]
    assert collect_table("pack_voltage_alarm", "vin", "fault_details") == [
        ("FLAT", "整包欠压")
    ]
    assert collect_table("soc_warnings", "pt", "warn_level") == [("20250629", "中")]
    assert collect_table("temp_warnings", "vin") == []
    assert ("soc_car_filter", "20250629", "A", 1, 1) in collect_sorted(inventory_df)


def test_overlapping_writes_keep_overwrite_mode_then_restore_session_config(spark):
    session = spark.newSession()
    conf_key = "spark.sql.sources.partitionOverwriteMode"
    # Simulate two threads: the context that was entered first also exits first.
    with ExitStack() as first_context:
        first_context.enter_context(forced_setting(session, conf_key, "dynamic"))
        with forced_setting(session, conf_key, "dynamic"):
            first_context.close()
            active_mode = session.conf.get(conf_key)
    assert (active_mode.lower(), session.conf.get(conf_key).lower()) == (
        "dynamic",
        "static",
    )
