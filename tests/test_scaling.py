"""Tests for query plan properties that matter on a cluster and code paths used only for large data."""

from datetime import date

import numpy as np
import pytest

from celldrift.operators import joins, suspects
from celldrift.operators.dedup import deduplicate_frames
from celldrift.operators.models import filter_vehicles_by_chemistry
from celldrift.operators.quantiles import compute_exact_quantiles
from celldrift.operators.rowscan import coalesce_ranges, select_records
from celldrift.plans import (
    chains,
    daily,
    drift,
    ingest,
    loading,
    resistance,
    rests,
    review,
)
from celldrift.rules import SuspectRule
from celldrift.sources.sinks import ParquetTable
from celldrift.sources.tables import read_table
from celldrift.streaming import signals
from tests.compare import (
    assert_same_table,
    executed_plan,
    collect_sorted,
    run_sql,
    same_value,
    shuffled_columns,
)
from tests.test_results_match_sql import REFERENCE_SQL


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize(
    "job",
    [
        daily.lfp_soc_feature_daily,
        rests.soc_shift,
        ingest.rowkey_scan,
        resistance.internal_resistance,
        loading.row_store_read,
        review.suspect_case_files,
        drift.soc_levels,
        signals.stream_pack_voltage_alarm,
    ],
    ids=lambda job: job.__name__,
)
def test_results_match_reference_sql_with_broadcast_disabled(spark, odd_dir, job):
    assert_same_table(job(spark, odd_dir), run_sql(odd_dir, REFERENCE_SQL[job]))


@pytest.mark.usefixtures("nothing_is_small")
def test_large_lookup_uses_salted_join_instead_of_broadcast(spark, plan_of):
    df = spark.range(1000).selectExpr("id", "id % 2 AS key")
    joined_df = joins.lookup_join(df, spark.range(2).toDF("key"), "key", spread_by="id")
    plan = plan_of(joined_df)
    assert (
        "Broadcast" not in plan
        and plan.count("hashpartitioning(key") == 2
        and "salt" in plan
    )
    assert joined_df.count() == 1000


@pytest.mark.parametrize("spread_by", [None, "id"])
def test_broadcast_decision_uses_row_count_after_explode(
    spark, plan_of, monkeypatch, spread_by
):
    def explain_join(num_keys: int) -> str:
        lookup_df = spark.range(1).selectExpr(
            f"explode(sequence(id + 1, {num_keys})) AS key"
        )
        df = spark.range(10**9).selectExpr("id", "id AS key")
        return plan_of(joins.lookup_join(df, lookup_df, "key", spread_by=spread_by))

    monkeypatch.setattr(joins, "BROADCAST_ROWS", 100)
    assert "Broadcast" in explain_join(100) and "Broadcast" not in explain_join(101)


def test_duplicates_are_dropped_before_shuffle(spark, odd_dir, plan_of):
    plan = plan_of(deduplicate_frames(read_table(spark, odd_dir, "frames")))
    assert "Partial" in plan.split("Exchange")[1]


def test_daily_features_scan_frames_once_and_shuffle_twice(spark, odd_dir):
    plan = executed_plan(daily.new_soc_features(spark, odd_dir))
    assert plan.count("/frames.parquet") == 1
    assert sum("rowkey" in columns for columns in shuffled_columns(plan)) == 2
    assert "Python" not in plan and "SinglePartition" not in plan


def test_cell_arrays_of_invalid_frames_are_dropped_before_first_shuffle(
    spark, odd_dir, plan_of
):
    plan = plan_of(daily.new_soc_features(spark, odd_dir))
    assert (
        "END AS vol_units"
        in plan.split("FileScan")[0].split("Exchange hashpartitioning")[-1]
    )


def test_cell_arrays_are_not_shuffled_when_only_validity_is_needed(spark, odd_dir):
    shuffles = shuffled_columns(executed_plan(rests.static_segments(spark, odd_dir)))
    assert shuffles and not any("vol_units" in columns for columns in shuffles)


def test_records_are_parsed_once_in_scan_stage(spark, odd_dir):
    plan = executed_plan(resistance.internal_resistance(spark, odd_dir))
    [upstream_plan, _] = plan.split("from_json(StructField(seal_")
    assert "frame_records.parquet" in upstream_plan and "Exchange" not in upstream_plan


def test_cell_analyses_share_one_history_scan(spark, odd_dir, plan_of):
    result_df = drift.soc_judges(spark, odd_dir)
    result_df.collect()
    assert plan_of(result_df).count("FileScan") <= 2


def test_range_scans_use_equi_joins_or_pushed_filters(spark, odd_dir, plan_of):
    plan = plan_of(ingest.rowkey_scan(spark, odd_dir))
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_filter_is_pushed_down_for_hundreds_of_scan_requests(
    spark, large_sample_dir, plan_of
):
    plan = plan_of(ingest.rowkey_scan(spark, large_sample_dir))
    assert "PushedFilters: [Or(Or(" in plan and "Exchange hashpartitioning" not in plan


def test_coalesce_ranges_preserves_widest_gaps():
    ranges = [("x", "y"), ("a", "c"), ("b", "b1"), ("d", "e"), ("m", "n")]
    assert coalesce_ranges(ranges, 3) == [("a", "e"), ("m", "n"), ("x", "y")]
    assert coalesce_ranges(ranges, 9) == [
        ("a", "c"),
        ("d", "e"),
        ("m", "n"),
        ("x", "y"),
    ]


@pytest.mark.parametrize("count", [1, 65, 5000])
def test_select_records_avoids_shuffle_for_any_vin_count(
    spark, odd_dir, plan_of, count
):
    records_df = read_table(spark, odd_dir, "frame_records")
    vins = [f"TESTVEHICLE{number:06d}" for number in range(5, 5 + count)]
    selected_df = select_records(records_df, vins)
    plan = plan_of(selected_df)
    assert "Exchange hashpartitioning" not in plan and "PushedFilters: []" not in plan
    assert (
        assert_same_table(
            selected_df, records_df.filter(records_df.rowkey.startswith("500000"))
        )
        == 420
    )


def test_suspect_screening_prunes_partitions_and_pushes_down_vins(
    spark, odd_dir, tmp_path, monkeypatch
):
    history_df = read_table(spark, odd_dir, "soc_history")
    screening_plans = []
    table = ParquetTable.like(history_df, f"{tmp_path}/history", "pt")
    table.append(history_df)

    def spy(df, vehicles_df):
        screening_plans.append(executed_plan(vehicles_df))
        return joins.of_vehicles(df, vehicles_df)

    monkeypatch.setattr(suspects, "of_vehicles", spy)
    plan = executed_plan(
        chains.get_merged_soc_suspects(table.read(), date(2025, 6, 30), SuspectRule())
    )
    assert (
        ">= 20250518" in screening_plans[0].split("PartitionFilters")[1].split("]")[0]
    )
    assert "PushedFilters: [In(vin" in plan[: plan.index("Exchange")]


def test_chemistry_filter_is_applied_before_any_shuffle(spark, odd_dir, plan_of):
    frames_df, models_df = (
        read_table(spark, odd_dir, name) for name in ("frames", "pack_models")
    )
    lfp_df = filter_vehicles_by_chemistry("LFP", frames_df, models_df)
    plan = plan_of(lfp_df)
    assert "Exchange" not in plan[: plan.index("FileScan")]
    assert lfp_df.select("vin").distinct().count() == 3


def test_few_wide_rows_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_JSON_BYTES", 1000)
    assert joins.is_broadcastable(spark.range(10))
    assert not joins.is_broadcastable(
        spark.range(10).selectExpr("sequence(1, 100) AS cells")
    )


def test_history_partitions_are_pruned_to_lookback_window(
    spark, odd_dir, tmp_path, plan_of
):
    history_df = spark.read.parquet(f"{odd_dir}/soc_history.parquet")
    history_df.write.partitionBy("pt").parquet(f"{tmp_path}/soc_history.parquet")
    bad_cells_df = drift.bad_cells(spark, str(tmp_path))
    assert (
        ">= 20250518"
        in plan_of(bad_cells_df).split("PartitionFilters")[1].split("]")[0]
    )
    assert_same_table(bad_cells_df, drift.bad_cells(spark, odd_dir))


def test_bucketed_quantiles_are_exact(spark):
    rng = np.random.default_rng(1)
    groups = {
        "crowded": 5 + rng.random(500) / 1e6,
        "ties": rng.integers(-2, 3, 400).astype(float),
        "two": np.array([1.0, 1e12]),
        "wide": rng.standard_cauchy(901),
        "zero": np.array([0.0]),
    }
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    quantiles = {"least": 0.0, "middle": 0.5, "tail": 0.99, "greatest": 1.0}
    actual_df = compute_exact_quantiles(
        spark.createDataFrame(rows, "g string, v double"), "g", "v", quantiles
    )
    expected = [
        (name, *np.quantile(values, [0, 0.5, 0.99, 1]))
        for name, values in groups.items()
    ]
    assert same_value(collect_sorted(actual_df), expected)
