"""Join, sampling and top-k helpers that scale to large or skewed inputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import floor, lit, log2, pmod, xxhash64


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Left join to a lookup table that has one row per key and may be as large as ``df``.

    Rows are salted by their ``salt_by`` column, and each lookup row is replicated only for the
    salts that occur with its key. This spreads hot keys across all tasks without replicating rare
    keys. ``df`` is read twice and should be materialized first.
    """
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = df.withColumn("salt", pmod(xxhash64(salt_by), lit(num_salts)))
    replicated_df = salted_df.select(key, "salt").distinct().join(lookup_df, key)
    return salted_df.join(replicated_df, [key, "salt"], "left").drop("salt")


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows ordered by the hash of ``key``, reproducibly on any cluster."""
    uniform_hash = xxhash64(key) / 2.0**64 + 0.5
    # Filter first so the combined task output is not much larger than the sample.
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return df.filter(uniform_hash <= fraction).orderBy(uniform_hash).limit(max_rows)


def is_most_frequent(counts_df: DataFrame, max_rows: int) -> Column:
    """Return a predicate that selects at most ``max_rows`` rows with the highest ``uses``.

    The cutoff comes from a histogram, since a top-k would collect that many rows from every task.
    """
    bucket = floor(16 * log2("uses"))
    running_total = 0
    for bucket_id, row_count in sorted(
        counts_df.groupBy(bucket).count().collect(), reverse=True
    ):
        running_total += row_count
        if running_total > max_rows:
            return bucket > bucket_id
    return lit(True)
