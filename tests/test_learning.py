"""Tests for the ML models: holdout accuracy, data leakage and very small fleets."""

from random import Random

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegressionModel

from celldrift.plans import learning
from celldrift.plans.shared_sql import SOC_DAYS, SOC_RUN_DAY
from tests.compare import assert_same_table, collect_sorted, run_sql, same_value
from tests.rows import make_cell_history, write_tables

MEASURED_DAYS = f"SELECT * FROM ({SOC_DAYS}) WHERE max_diff IS NOT NULL"


def area_under_roc(scores, labels):
    margins = scores[labels == 1].to_numpy()[:, None] - scores[labels == 0].to_numpy()
    return (np.sign(margins).mean() + 1) / 2


def saved_path(tmp_path, name):
    [path] = tmp_path.glob(f"*/{name}")
    return str(path)


def test_clusters_are_compact_converged_and_ordered_by_peak(spark, data_dir, tmp_path):
    result_df = learning.degradation_clusters(spark, data_dir, str(tmp_path))
    profiles_query = f"""
        SELECT vin, avg(max_diff) AS mean_diff, max(max_diff) AS peak_diff,
               arg_max(max_diff, stat_date) - arg_min(max_diff, stat_date) AS net_change
        FROM ({MEASURED_DAYS}) GROUP BY vin"""
    assert_same_table(result_df.drop("cluster_no"), run_sql(data_dir, profiles_query))

    vehicles = result_df.drop("vin").toPandas().set_index("cluster_no")
    centroids = vehicles.groupby(level=0).mean()
    assert (
        list(centroids.index) == [1, 2, 3, 4, 5]
        and centroids.peak_diff.is_monotonic_increasing
    )
    distances = ((vehicles.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) + 1 == vehicles.index).all()
    assert (
        distances.min(axis=1).sum()
        <= ((vehicles - vehicles.mean()) ** 2).to_numpy().sum() / 2
    )
    clusters_df = spark.read.parquet(saved_path(tmp_path, "clusters"))
    cluster_sizes = vehicles.groupby(level=0).size()
    assert collect_sorted(clusters_df, "cluster_no", "vehicles") == list(
        cluster_sizes.items()
    )


def test_fewer_distinct_points_than_k_yield_one_cluster_each(spark, tmp_path):
    history = [
        *make_cell_history("A", [9.0]),
        *make_cell_history("B", [1.0]),
        *make_cell_history("C", [9.0]),
    ]
    result_df = learning.degradation_clusters(
        spark, write_tables(tmp_path, soc_history=history)
    )
    assert collect_sorted(result_df, "vin", "cluster_no") == [
        ("A", 2),
        ("B", 1),
        ("C", 2),
    ]


def test_extreme_outliers_do_not_produce_empty_clusters(spark, tmp_path):
    history = [
        row
        for power in range(7)
        for row in make_cell_history(str(power), [100.0**power])
    ]
    result_df = learning.degradation_clusters(
        spark, write_tables(tmp_path, soc_history=history)
    )
    assert [
        cluster for _, cluster in collect_sorted(result_df, "vin", "cluster_no")
    ] == [1, 1, 1, 2, 3, 4, 5]


def test_fault_risk_auc_and_calibration_on_held_out_vehicles(
    spark, large_sample_dir, tmp_path
):
    risks = learning.fault_risk_model(spark, large_sample_dir, str(tmp_path)).toPandas()
    reference_query = f"""
        SELECT vin, coalesce(max(max_diff), 0) AS peak, max(fault_found) AS found
        FROM ({SOC_DAYS}) LEFT JOIN inspections USING (vin) GROUP BY vin"""
    vehicles = (
        run_sql(large_sample_dir, reference_query)
        .to_pandas()
        .merge(risks, "outer", validate="1:1")
    )
    assert vehicles.risk.between(0, 1).all() and vehicles.label.equals(vehicles.found)

    labeled = vehicles.dropna()
    auc = area_under_roc(labeled.risk, labeled.label)
    assert auc >= area_under_roc(labeled.peak, labeled.label) - 0.05
    assert labeled.risk.mean() == pytest.approx(labeled.label.mean(), abs=0.05)
    metrics = spark.read.parquet(saved_path(tmp_path, "quality")).first()
    assert (metrics.vehicles, metrics.area_under_roc) == (
        len(labeled),
        pytest.approx(auc, abs=0.01),
    )


def test_vehicle_label_does_not_leak_into_its_own_risk(spark, tmp_path):
    history = [
        row for n in range(40) for row in make_cell_history(f"V{n}", [1.0, n / 2])
    ]

    def predict_risks(first_label):
        inspections = [
            {
                "inspection_id": n,
                "vin": f"V{n}",
                "fault_found": int(n > 20) if n else first_label,
            }
            for n in range(35)
        ]
        input_dir = tmp_path / str(first_label)
        write_tables(
            input_dir, soc_history=history, temp_history=[], inspections=inspections
        )
        return dict(
            collect_sorted(
                learning.fault_risk_model(spark, str(input_dir), folds=2), "vin", "risk"
            )
        )

    before, after = predict_risks(0), predict_risks(1)
    assert after["V0"] == pytest.approx(before["V0"], abs=1e-9)
    assert after["V39"] != pytest.approx(before["V39"], abs=1e-3)


def test_too_few_labels_fall_back_to_constant_risk(spark, tmp_path):
    history = [*make_cell_history("A", [1.0]), *make_cell_history("B", [None])]
    inspections = [{"inspection_id": 1, "vin": "A", "fault_found": 1}]
    input_dir = write_tables(
        tmp_path, soc_history=history, temp_history=[], inspections=inspections
    )
    assert collect_sorted(learning.fault_risk_model(spark, input_dir)) == [
        ("A", 1, 0.5),
        ("B", None, 0.5),
    ]


def test_forecasts_cover_days_after_cutoff(spark, odd_dir):
    result_df = learning.deviation_forecast(spark, odd_dir)
    query = f"""
        WITH days AS (SELECT *, stat_date > {SOC_RUN_DAY} - 15 AS held_out FROM ({MEASURED_DAYS}))
        SELECT vin, stat_date, (stat_date - origin)::INT AS horizon_days,
               max_diff AS actual, carried
        FROM days JOIN (SELECT vin, max(stat_date) AS origin,
                               arg_max(max_diff, stat_date) AS carried
                        FROM days WHERE NOT held_out GROUP BY vin) USING (vin)
        WHERE held_out"""
    assert assert_same_table(result_df.drop("forecast"), run_sql(odd_dir, query)) > 0
    assert all(
        0 <= forecast < np.inf for (forecast,) in collect_sorted(result_df, "forecast")
    )


def test_forecasts_outperform_last_value_baseline(spark, large_sample_dir, tmp_path):
    held_out = learning.deviation_forecast(
        spark, large_sample_dir, str(tmp_path)
    ).toPandas()
    rmse = [
        ((held_out[name] - held_out.actual) ** 2).mean() ** 0.5
        for name in ("forecast", "carried")
    ]
    assert rmse[0] < rmse[1]
    metrics_df = spark.read.parquet(saved_path(tmp_path, "errors"))
    assert same_value(collect_sorted(metrics_df), [(len(held_out), *rmse)])
    assert LinearRegressionModel.load(saved_path(tmp_path, "model")).numFeatures == 4


def test_forecasts_outperform_baseline_on_large_fleet_with_different_distribution(
    spark, tmp_path
):
    # Every tenth vehicle drifts, with its own start day and rate. All vehicles have added noise.
    drift_expr = "if(car % 10 = 0, greatest(day - pmod(hash(car), 60), 0) * (1 + car % 7) / 100, 0)"
    vehicle_days_df = spark.range(3000 * 70).selectExpr(
        "id DIV 70 AS car",
        "int(id % 70) AS day",
        "date_add(DATE '2025-01-06', day) AS date",
    )
    vehicle_days_df.selectExpr(
        "concat('V', car) AS vin",
        "string(date) AS stat_date",
        "50D * day AS start_mileage",
        "50D * day + 40 AS end_mileage",
        "30L AS num",
        f"array(0.5D, 1D + {drift_expr} + pmod(hash(car, day), 100) / 500) AS delta_soc",
        "'van' AS car_type",
        "date_format(date, 'yyyyMMdd') AS pt",
    ).write.parquet(f"{tmp_path}/soc_history.parquet")
    held_out = learning.deviation_forecast(spark, str(tmp_path)).toPandas()
    mse = [
        ((held_out[name] - held_out.actual) ** 2).mean()
        for name in ("forecast", "carried")
    ]
    assert held_out.vin.nunique() == 3000 and mse[0] < mse[1]


def test_values_after_cutoff_do_not_leak_into_forecasts(spark, tmp_path):
    def run_forecast(future):
        rng = Random(1)
        past_series = [
            [n * day / 50 + rng.random() for day in range(40)] for n in range(8)
        ]
        history = [
            row
            for n, past in enumerate(past_series)
            for row in make_cell_history(f"V{n}", past + future)
        ]
        input_dir = write_tables(tmp_path / str(future[0]), soc_history=history)
        return collect_sorted(
            learning.deviation_forecast(spark, input_dir).drop("actual")
        )

    expected = run_forecast([1.0] * 14)
    assert any(last_value != forecast for *_, last_value, forecast in expected)
    assert same_value(run_forecast([50.0] * 14), expected)
