"""Result tables that a stream upserts by key, at a cost that scales with the changed data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, struct

from celldrift.operators.joins import lookup_join
from celldrift.sources.layout import VinBuckets
from celldrift.sources.sinks import ParquetTable
from celldrift.sources.storage import checkpoint


@dataclass(frozen=True)
class KeyedTable:
    """A plain Parquet table that holds only the latest row per key after each batch.

    It is partitioned by VIN ``bucket``, so a batch rewrites only the buckets with changed rows.
    Writes are idempotent, so a batch can be replayed after an interruption.
    """

    stored: ParquetTable
    keys: tuple[str, ...]
    buckets: VinBuckets

    @classmethod
    def like(
        cls, df: DataFrame, path: str, keys: Sequence[str], vin_buckets: int
    ) -> KeyedTable:
        """Return the table at ``path`` with the schema of ``df``.

        If ``stat_date`` is a key, the table is also partitioned by it.
        """
        buckets = VinBuckets.of_table(df.sparkSession, path, vin_buckets)
        date_cols = [key for key in keys if key == "stat_date"]
        table = ParquetTable.like(buckets.add(df), path, *date_cols, "bucket")
        table.finish_rewrite()
        return cls(table, tuple(keys), buckets)

    def read(self, scope: DataFrame | None = None) -> DataFrame:
        """Read all rows, or only those that match a row of ``scope`` on all of its columns."""
        if scope is None:
            return self.stored.read().drop("bucket")
        candidates = self.stored.read_partitions(self.buckets.add(scope)).drop("bucket")
        return lookup_join(candidates, scope, scope.columns, "left_semi")

    def put(self, df: DataFrame) -> None:
        """Upsert the rows of ``df`` by key."""
        self.stored.upsert(self.buckets.add(df), self.keys)

    def replace(self, df: DataFrame, scope: DataFrame | None = None) -> None:
        """Upsert and delete rows so that ``read(scope)`` equals ``df``."""
        old_df, new_df = (
            side_df.select(*self.keys, struct(*df.columns).alias(name))
            for name, side_df in (("old", self.read(scope)), ("new", df))
        )
        diff_df = (
            old_df.join(new_df, list(self.keys), "full")
            .filter("NOT old <=> new")
            .drop("old")
        )
        changes = checkpoint(self.buckets.add(diff_df))
        upserts = changes.filter(isnotnull("new")).select("new.*", "bucket")
        self.stored.upsert(upserts, self.keys, superseded=changes)
