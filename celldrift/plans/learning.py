"""Fleet-wide machine learning jobs.

Each training run saves its model and report to a new folder under ``output_dir``, so earlier
models remain available for comparison.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull, lit

from celldrift.operators import clustering, fault_risk, forecasting
from celldrift.operators.suspects import (
    get_daily_peaks,
    with_soc_peak,
    with_temperature_peak,
)
from celldrift.sources.storage import ManagedFolder, checkpoint, resolve_output_folder
from celldrift.sources.tables import latest_day, read_table

__all__ = ["degradation_clusters", "fault_risk_model", "deviation_forecast"]


def _get_training_folder(
    spark: SparkSession, output_dir: str | None, label: str
) -> str:
    return ManagedFolder(spark, resolve_output_folder(spark, output_dir), label).path


def _get_non_null_peaks(history: DataFrame) -> DataFrame:
    return get_daily_peaks(with_soc_peak(history)).filter(isnotnull("max_diff"))


def degradation_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clusters: int = 5,
    seed: int = 1,
) -> DataFrame:
    """Cluster vehicles by their peak deviation over time.

    This lets analysts review patterns rather than individual plots. Cluster means and sizes are
    written to ``degradation_clusters-*/clusters``.
    """
    peaks = _get_non_null_peaks(read_table(spark, data_dir, "soc_history"))
    profiles = checkpoint(clustering.build_deviation_profiles(peaks))
    assignments, cluster_means = clustering.cluster_vehicles(profiles, clusters, seed)
    cluster_means.write.parquet(
        f"{_get_training_folder(spark, output_dir, 'degradation_clusters')}/clusters"
    )
    return assignments


def fault_risk_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, folds: int = 5
) -> DataFrame:
    """Train a pack fault classifier on workshop inspection results and score every vehicle.

    Inspected vehicles get out-of-fold scores; all others are scored by the saved model. The
    ``model`` and its out-of-fold ``quality`` metrics are written to ``fault_risk-*``. With too few
    labels, training is skipped and every vehicle gets a risk of 0.5.
    """
    vehicle_features = checkpoint(
        fault_risk.build_vehicle_features(
            get_daily_peaks(with_soc_peak(read_table(spark, data_dir, "soc_history"))),
            get_daily_peaks(
                with_temperature_peak(read_table(spark, data_dir, "temp_history"))
            ),
            read_table(spark, data_dir, "inspections"),
            folds,
        )
    )
    labelled_df = vehicle_features.filter(isnotnull("label"))
    if not fault_risk.has_enough_labels(labelled_df, folds):
        return vehicle_features.select("vin", "label", lit(0.5).alias("risk"))

    folder = _get_training_folder(spark, output_dir, "fault_risk")
    fault_risk.fit_model(labelled_df).save(f"{folder}/model")
    out_of_fold_scores = fault_risk.score_out_of_fold(labelled_df, folds)
    fault_risk.evaluate_risk_scores(out_of_fold_scores).write.parquet(
        f"{folder}/quality"
    )
    saved_model = LogisticRegressionModel.load(f"{folder}/model")
    return out_of_fold_scores.union(
        fault_risk.score_vehicles(vehicle_features.filter(isnull("label")), saved_model)
    )


def deviation_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    horizon_days: int = 14,
) -> DataFrame:
    """Forecast each vehicle's peak cell deviation and backtest on the latest days of the history.

    The model is trained only on data from before that holdout period. The ``model`` and ``errors``
    are written to ``deviation_forecast-*``. The errors cover both the ``forecast`` and the
    last-value baseline (``carried``) that it must outperform.
    """
    history = read_table(spark, data_dir, "soc_history")
    cutoff_date = latest_day(history) - timedelta(days=horizon_days)
    examples = checkpoint(
        forecasting.build_forecast_examples(
            _get_non_null_peaks(history), cutoff_date, horizon_days
        )
    )
    folder = _get_training_folder(spark, output_dir, "deviation_forecast")
    train_df = examples.filter("period < 0")
    model = None
    if train_df.count() >= forecasting.MIN_TRAINING_EXAMPLES:
        model = forecasting.fit_model(train_df)
        model.save(f"{folder}/model")
    forecasts = forecasting.with_forecast(examples.filter("period = 0"), model)
    forecasting.compute_forecast_errors(forecasts).write.parquet(f"{folder}/errors")
    return forecasts.drop("period", "features")
