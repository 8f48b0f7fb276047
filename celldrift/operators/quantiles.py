"""Exact quantiles for groups of any size. Spark's ``percentile`` buffers a group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    exists,
    expr,
    first,
    floor,
    lit,
    log1p,
    signum,
    when,
)

# Buckets per unit on the log scale; each bucket is about 0.1 percent wide.
_BUCKET_RESOLUTION = 1024


def compute_exact_quantiles(
    df: DataFrame, group_col: str, value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute each quantile q per non-null group, interpolating linearly at rank q * (n - 1).

    Values are first counted into narrow buckets. The counts identify the buckets that contain the
    target ranks, and only the distinct values in those buckets are sorted.
    """
    bucket = signum(value_col) * floor(log1p(F.abs(value_col)) * _BUCKET_RESOLUTION)
    # A nullable join key would add a null filter to only some branches, causing a second scan.
    bucketed_df = df.select(
        group_col, value_col, coalesce(bucket.cast("int"), lit(0)).alias("bucket")
    )

    def fractional_rank(quantile: Column | float) -> Column:
        return (col("total") - 1) * quantile

    def is_in_bucket(quantile: Column) -> Column:
        reaches_bucket_start = ceil(fractional_rank(quantile)) >= col("ranks_before")
        return reaches_bucket_start & (
            floor(fractional_rank(quantile)) < expr("ranks_before + count")
        )

    group_window = Window.partitionBy(group_col)
    target_buckets = (
        bucketed_df.groupBy(group_col, "bucket")
        .count()
        .withColumns(
            {
                "ranks_before": F.sum("count").over(group_window.orderBy("bucket"))
                - col("count"),
                "total": F.sum("count").over(group_window),
            }
        )
        .filter(exists(lit(list(quantiles.values())), is_in_bucket))
        .drop("count")
    )

    bucket_window = Window.partitionBy(group_col, "bucket").orderBy(value_col)
    first_rank = col("ranks_before") + F.sum("count").over(bucket_window) - col("count")
    ranked_df = (
        bucketed_df.groupBy(group_col, "bucket", value_col)
        .count()
        .join(target_buckets, [group_col, "bucket"])
        .withColumn("first_rank", first_rank)
    )

    def interpolate(quantile: float) -> Column:
        target_rank = fractional_rank(quantile)
        lower, upper = (
            F.max(when(col("first_rank") <= rank, col(value_col)))
            for rank in (floor(target_rank), ceil(target_rank))
        )
        return lower + (upper - lower) * first(target_rank - floor(target_rank))

    return ranked_df.groupBy(group_col).agg(
        *(interpolate(quantile).alias(name) for name, quantile in quantiles.items())
    )


def compute_histogram_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute each group's ``total``, ``least``, ``greatest`` and quantiles at rank ceil(q * n).

    Each row represents ``count`` occurrences of a value, and values must have low cardinality.
    Only one count per value is then shuffled, which is exact and cheaper than a sketch.
    """
    group_window = Window.partitionBy(*keys)
    histogram = (
        df.groupBy(*keys, value_col)
        .agg(F.sum("count").alias("count"))
        .withColumns(
            {
                "last_rank": F.sum("count").over(group_window.orderBy(value_col)),
                "total": F.sum("count").over(group_window),
            }
        )
    )

    def value_at_quantile(quantile: float) -> Column:
        return F.min(when(col("last_rank") >= col("total") * quantile, col(value_col)))

    return histogram.groupBy(*keys).agg(
        F.sum("count").alias("total"),
        F.min(value_col).alias("least"),
        F.max(value_col).alias("greatest"),
        *(
            value_at_quantile(quantile).alias(name)
            for name, quantile in quantiles.items()
        ),
    )
