"""Cluster vehicles by how their maximum cell deviation changes over time."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    lit,
    max_by,
    min_by,
)

PROFILE_COLUMNS = ("mean_diff", "peak_diff", "net_change")

_KMEANS_ATTEMPTS = 10


def build_deviation_profiles(peaks: DataFrame) -> DataFrame:
    """Compute each vehicle's ``PROFILE_COLUMNS``: the mean, maximum and net change of ``max_diff``."""
    first = min_by("max_diff", "stat_date")
    last = max_by("max_diff", "stat_date")
    return peaks.groupBy("vin").agg(
        avg("max_diff").alias("mean_diff"),
        F.max("max_diff").alias("peak_diff"),
        (last - first).alias("net_change"),
    )


def _assign_clusters(profiles: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Add ``group``, assigning each profile to one of ``num_clusters`` non-empty k-means clusters.

    If there are at most ``num_clusters`` distinct points, each gets its own cluster instead.
    """
    point = array(*PROFILE_COLUMNS)
    distinct_rows = (
        profiles.select(point.alias("point")).distinct().take(num_clusters + 1)
    )
    if len(distinct_rows) <= num_clusters:
        centroids = array(*(lit(row.point) for row in distinct_rows)).cast(
            "array<array<double>>"
        )
        return profiles.withColumn(
            "group", array_position(centroids, point).cast("int")
        )

    points = profiles.withColumn("features", array_to_vector(point))
    # Extreme outliers can leave initialization with too few candidate centroids, so retry if a
    # cluster ends up empty.
    for attempt in range(_KMEANS_ATTEMPTS):
        model = KMeans(
            k=num_clusters,
            seed=seed + attempt,
            initSteps=2 + 2 * attempt,
            maxIter=500,
            tol=1e-9,
            predictionCol="group",
        ).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model.transform(points).drop("features")
    raise RuntimeError(
        f"k-means found no {num_clusters} non-empty clusters in {_KMEANS_ATTEMPTS} attempts."
    )


def cluster_vehicles(
    profiles: DataFrame, num_clusters: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Return the profiles with their ``cluster_no``, and each cluster's means and size.

    Clusters are numbered from 1 by ascending mean peak. ``profiles`` is evaluated many times.
    """
    clustered = _assign_clusters(profiles, num_clusters, seed)
    cluster_stats = clustered.groupBy("group").agg(
        *(avg(name).alias(name) for name in PROFILE_COLUMNS),
        count("*").alias("vehicles"),
    )
    ranked = sorted(
        cluster_stats.collect(),
        key=lambda row: (row.peak_diff, row.mean_diff, row.net_change),
    )
    group_order = lit([row.group for row in ranked]).cast("array<int>")
    cluster_no = array_position(group_order, col("group")).cast("int")
    return tuple(
        df.withColumn("cluster_no", cluster_no).drop("group")
        for df in (clustered, cluster_stats)
    )
