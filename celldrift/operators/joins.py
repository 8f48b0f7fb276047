"""Join large tables with lookup tables, handling any table size and skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
)

from celldrift.sources.metastore import quoted_text
from celldrift.sources.storage import checkpoint, estimated_bytes, has_generator

BROADCAST_BYTES = 16 * 2**20
BROADCAST_ROWS = 1_000_000
BROADCAST_JSON_BYTES = 64 * 2**20
NUM_SALT_BUCKETS = 64
LISTED_VINS = 20_000


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a helper column name that does not collide with any column of the DataFrames."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate each row's in-memory size from its size as JSON."""
    return octet_length(to_json(struct(*df.columns))).cast("long")


def is_within_broadcast_limit(rows: int, size: int | None) -> bool:
    """Check a row count and a sum of :func:`estimate_row_bytes` against the broadcast limits."""
    return rows <= BROADCAST_ROWS and (size or 0) <= BROADCAST_JSON_BYTES


def is_broadcastable(df: DataFrame) -> bool:
    """Check whether the DataFrame is small enough to broadcast. Triggers a Spark job."""
    return is_within_broadcast_limit(
        *df.agg(count("*"), F.sum(estimate_row_bytes(df))).first()
    )


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str | Sequence[str],
    how: str = "inner",
    spread_by: str | None = None,
) -> DataFrame:
    """Join ``rows`` with a narrow lookup table; ``how`` is ``inner`` or a ``left`` join variant.

    The lookup table is broadcast if its files are small and its plan has no generator (such as
    ``explode``), or if its computed row count and size are within the broadcast limits. This avoids
    shuffling ``rows`` and their arrays. A larger table uses a sort-merge join. If the join key may
    be skewed, pass a column of ``rows`` as ``spread_by``: its hash salts each key into
    ``NUM_SALT_BUCKETS`` buckets.
    """
    join_keys = [key] if isinstance(key, str) else list(key)
    if estimated_bytes(lookup_df) <= BROADCAST_BYTES and (
        not has_generator(lookup_df) or is_broadcastable(lookup_df)
    ):
        return rows.join(broadcast(lookup_df), join_keys, how)
    lookup_df = checkpoint(lookup_df)
    if is_broadcastable(lookup_df):
        return rows.join(broadcast(lookup_df), join_keys, how)
    # Force a sort-merge join, since Spark's size estimate may be far too low.
    if spread_by is None:
        return rows.join(lookup_df.hint("merge"), join_keys, how)
    salt_col = unique_column_name("salt", rows, lookup_df)
    salted_df = rows.withColumn(
        salt_col, pmod(F.hash(spread_by), lit(NUM_SALT_BUCKETS))
    )
    replicated_df = lookup_df.withColumn(
        salt_col, explode(sequence(lit(0), lit(NUM_SALT_BUCKETS - 1)))
    )
    return salted_df.join(
        replicated_df.hint("merge"), [*join_keys, salt_col], how
    ).drop(salt_col)


def create_vin_df(spark: SparkSession, vins: Sequence[str]) -> DataFrame:
    """Create a DataFrame with one row per distinct ``vin``."""
    return spark.createDataFrame(
        pa.table({"vin": pa.array(sorted(set(vins)), pa.string())})
    )


def of_vehicles(rows: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Filter ``rows`` to the given ``vehicles``, a DataFrame with one row per ``vin``.

    Up to ``LISTED_VINS`` vehicles become an ``IN`` predicate, which unlike a join is pushed down to
    the scan. This prunes buckets and skips row groups by their statistics, dictionaries and Bloom
    filters. Larger sets use a semi join.
    """
    vins = [row.vin for row in vehicles.select("vin").take(LISTED_VINS + 1)]
    if len(vins) > LISTED_VINS:
        return lookup_join(rows, vehicles.select("vin"), "vin", "left_semi").select(
            rows.columns
        )
    return rows.filter(
        f"vin IN ({', '.join(map(quoted_text, sorted(vins))) or 'NULL'})"
    )
