"""Predict pack fault probability with logistic regression trained on workshop inspections."""

from __future__ import annotations

import functools
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    lit,
    log1p,
    max_by,
    pmod,
    when,
)

# Minimum number of vehicles per label in every training set.
MIN_SAMPLES_PER_LABEL = 3

# Stabilizes the fit on small fleets with separable classes; negligible for large fleets.
_REGULARIZATION = 0.01


def build_vehicle_features(
    soc_peaks: DataFrame, temp_peaks: DataFrame, inspections: DataFrame, num_folds: int
) -> DataFrame:
    """Build ``features``, a nullable ``label`` and a ``fold`` for each vehicle in ``soc_peaks``.

    The features are the log-scaled peak, mean and latest ``max_diff`` of both signals. A latest
    value far below the peak indicates a repaired pack.
    """

    def summarize(peaks: DataFrame, signal: str) -> DataFrame:
        measurement_date = when(isnotnull("max_diff"), col("stat_date"))
        return peaks.groupBy("vin").agg(
            F.max("max_diff").alias(f"{signal}_peak"),
            avg("max_diff").alias(f"{signal}_mean"),
            max_by("max_diff", measurement_date).alias(f"{signal}_latest"),
        )

    vehicles = summarize(soc_peaks, "soc").join(
        summarize(temp_peaks, "temp"), "vin", "left"
    )
    log_features = (
        log1p(greatest(name, lit(0.0))) for name in vehicles.columns if name != "vin"
    )
    labels = inspections.groupBy("vin").agg(F.max("fault_found").alias("label"))
    return vehicles.join(labels, "vin", "left").select(
        "vin",
        "label",
        array_to_vector(array(*log_features)).alias("features"),
        pmod(F.hash("vin"), lit(num_folds)).alias("fold"),
    )


def has_enough_labels(labelled_df: DataFrame, num_folds: int) -> bool:
    """Check that every cross-validation training split has enough vehicles of both labels."""
    counts = labelled_df.groupBy("fold", "label").count().collect()
    return all(
        sum(row["count"] for row in counts if row.label == label and row.fold != fold)
        >= MIN_SAMPLES_PER_LABEL
        for fold in range(num_folds)
        for label in (0, 1)
    )


def fit_model(labelled_df: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression model on the labelled vehicles."""
    return LogisticRegression(regParam=_REGULARIZATION, tol=1e-4).fit(labelled_df)


def score_vehicles(vehicles: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Score vehicles with ``model`` and return ``(vin, label, risk)``."""
    risk = vector_to_array(col("probability"))[1].alias("risk")
    return model.transform(vehicles).select("vin", "label", risk)


def score_out_of_fold(labelled_df: DataFrame, num_folds: int) -> DataFrame:
    """Score each labelled vehicle with a model trained on the other folds."""

    @inheritable_thread_target(labelled_df.sparkSession)
    def score_fold(fold: int) -> DataFrame:
        model = fit_model(labelled_df.filter(col("fold") != fold))
        return score_vehicles(labelled_df.filter(col("fold") == fold), model)

    with ThreadPoolExecutor(num_folds) as pool:
        return functools.reduce(DataFrame.union, pool.map(score_fold, range(num_folds)))


def evaluate_risk_scores(holdout_scores: DataFrame) -> DataFrame:
    """Return one row of ranking and calibration metrics for the labelled vehicles' risk scores."""
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(
        holdout_scores
    )
    return holdout_scores.agg(
        count("*").alias("vehicles"),
        lit(auc).alias("area_under_roc"),
        expr("avg(pow(risk - label, 2)) AS brier_score"),
        avg("risk").alias("mean_risk"),
        avg("label").alias("fault_rate"),
    )
