"""Forecast each vehicle's maximum cell deviation in the coming days with a fleet-wide linear model."""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    datediff,
    expr,
    floor,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    negative,
    struct,
)

from celldrift.functions import arrays

MIN_TRAINING_EXAMPLES = 100

# Caps on the extrapolation horizon and the daily slope of a trend.
_MAX_TREND_DAYS = 21
_MAX_TREND_RATE = 1.5

# Sample weights decay by this factor per period of age, as fleet behaviour drifts over time.
_PERIOD_DECAY = 0.5


def build_forecast_examples(
    peaks: DataFrame, cutoff_date: date, period_days: int
) -> DataFrame:
    """Pair each day's ``actual`` value with the ``features`` known before its ``period`` began.

    Period 0 follows the cutoff date; negative periods replicate the task on historical data. To
    prevent leakage, features come only from the vehicle's latest row in an earlier period.
    """
    vehicle_window = Window.partitionBy("vin").orderBy("stat_date")

    def trailing_median(name: str, window_size: int) -> Column:
        return arrays.median(
            collect_list(name).over(vehicle_window.rowsBetween(1 - window_size, 0))
        )

    change = col("max_diff") - lag("max_diff").over(vehicle_window)
    rate = change / datediff("stat_date", lag("stat_date").over(vehicle_window))
    trend_snapshot = struct(
        "stat_date",
        "max_diff",
        trailing_median("rate", 3).alias("short_rate"),
        trailing_median("rate", 5).alias("long_rate"),
        (col("max_diff") - trailing_median("max_diff", 3)).alias("spike"),
    )
    period = floor((datediff("stat_date", lit(cutoff_date)) - 1) / period_days)
    prior_periods_window = vehicle_window.orderBy("period").rangeBetween(
        Window.unboundedPreceding, -1
    )
    vehicle_days = (
        peaks.withColumns({"rate": rate, "period": period})
        .withColumn("outlook", trend_snapshot)
        .withColumn("origin", F.max("outlook").over(prior_periods_window))
        .filter(isnotnull("origin"))
        .withColumn("horizon_days", datediff("stat_date", "origin.stat_date"))
    )

    capped_horizon = least("horizon_days", lit(_MAX_TREND_DAYS))
    trends = (
        least(greatest(f"origin.{name}", lit(0.0)), lit(_MAX_TREND_RATE))
        * capped_horizon
        for name in ("short_rate", "long_rate")
    )
    features = array(
        *trends,
        greatest("origin.spike", lit(0.0)),
        col("origin.max_diff") * capped_horizon,
    )
    return vehicle_days.select(
        "vin",
        "stat_date",
        "period",
        "horizon_days",
        col("max_diff").alias("actual"),
        col("origin.max_diff").alias("carried"),
        array_to_vector(features).alias("features"),
    )


def fit_model(past_examples: DataFrame) -> LinearRegressionModel:
    """Fit a linear model of the change from ``carried`` to ``actual``.

    There is no intercept, so all-zero features predict no change.
    """
    training_df = past_examples.select(
        "features",
        expr("actual - carried AS label"),
        F.pow(lit(_PERIOD_DECAY), negative("period")).alias("weight"),
    )
    estimator = LinearRegression(
        weightCol="weight", fitIntercept=False, solver="normal", regParam=1e-3
    )
    return estimator.fit(training_df)


def with_forecast(
    examples: DataFrame, model: LinearRegressionModel | None
) -> DataFrame:
    """Add a non-negative ``forecast``, falling back to ``carried`` if there is no model."""
    if model is None:
        return examples.withColumn("forecast", expr("greatest(carried, 0)"))
    forecast = expr("greatest(carried + prediction, 0)")
    return model.transform(examples).withColumn("forecast", forecast).drop("prediction")


def compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return one row with the RMSE of the forecast and of the last-value baseline."""
    return forecasts.selectExpr(
        "count(*) AS vehicle_days",
        "sqrt(avg(pow(forecast - actual, 2))) AS forecast_rmse",
        "sqrt(avg(pow(carried - actual, 2))) AS carried_rmse",
    )
