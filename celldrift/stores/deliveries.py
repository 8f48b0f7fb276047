"""Incremental exports that send downstream consumers only the rows changed since the last export.

Late records can update or delete days that have already been exported. Appending the full table
again would leave consumers with duplicate and conflicting rows. Instead, a hash of each exported
row is stored, and the next export contains only the rows whose hashes differ.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json, xxhash64

from celldrift.sources.landing import LoadLog
from celldrift.sources.sinks import read_parquet
from celldrift.sources.storage import checkpoint


class IncrementalExport:
    """Change sets in ``<path>/delivery=<n>`` for a table with unique, non-null keys.

    Applying them in order reproduces the table as of the latest delivery. A delivery is committed
    once its number is in ``<path>.loads/done``; an interrupted one is retried with the same number.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]) -> None:
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.log = LoadLog(spark, f"{path}.loads")

    def deliver(
        self, df: DataFrame, write_fn: Callable[[DataFrame, str], None]
    ) -> None:
        """Write the changed rows, if any, to the next delivery directory using ``write_fn``.

        The ``change`` column is ``new``, ``revised`` or ``withdrawn``; withdrawn rows contain only
        their key. ``df`` is evaluated more than once, and only keys and row hashes are compared.
        """
        last_id = self.log.last()
        digests = df.select(*self.keys, xxhash64(to_json(struct("*"))).alias("digest"))
        prev_digests = read_parquet(
            self.spark, digests.schema, [self._digests(last_id)] if last_id else []
        )
        change_expr = "if(told IS NULL, 'new', if(digest IS NULL, 'withdrawn', 'revised')) AS change"
        changed_keys = checkpoint(
            digests.join(
                prev_digests.withColumnRenamed("digest", "told"), self.keys, "full"
            )
            .filter("NOT digest <=> told")
            .selectExpr(*self.keys, change_expr)
        )
        if changed_keys.isEmpty():
            return
        # An inner join lets Spark broadcast a small set of changed keys and avoid a table shuffle.
        upserts = changed_keys.join(df, self.keys)
        deletes = changed_keys.filter("change = 'withdrawn'")
        delivery_df = upserts.unionByName(deletes, allowMissingColumns=True)
        write_fn(delivery_df.hint("rebalance"), f"{self.path}/delivery={last_id + 1}")
        digests.write.parquet(self._digests(last_id + 1), mode="overwrite")
        self.log.record(last_id + 1)

    def _digests(self, delivery_id: int) -> str:
        """Return the path of a delivery's digests.

        Two directories alternate so that an interrupted delivery leaves the previous digests intact.
        """
        return f"{self.path}.digests/turn={delivery_id % 2}"
