"""Table layout: VIN bucketing and small-file compaction."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from celldrift.sources import storage

# Enough for a few thousand vehicles. Size it so that each bucket holds a few files per day.
VIN_BUCKETS = 8


@dataclass(frozen=True)
class VinBuckets:
    """Hash partitioning by VIN, so updating some vehicles only touches their buckets."""

    count: int

    @classmethod
    def of_table(cls, spark: SparkSession, path: str, default_count: int) -> VinBuckets:
        """Return the bucketing of the table at ``path``. The first run fixes the bucket count."""
        marker_path = f"{path}.vin_buckets"
        if not (count := storage.read_marker(spark, marker_path)):
            storage.write_note(spark, marker_path, count := str(default_count))
        return cls(int(count))

    def add(self, df: DataFrame) -> DataFrame:
        """Add a ``bucket`` column computed from the hash of ``vin``."""
        return df.withColumn("bucket", expr(f"int(pmod(xxhash64(vin), {self.count}))"))


@dataclass(frozen=True)
class CompactionPolicy:
    """Compact a partition once it reaches twice its target file count plus ``spare_files``.

    Larger partitions are compacted less often, so the amortized rewrite cost per append is at most
    about one file of ``target_bytes``, regardless of partition size.
    """

    target_bytes: int = 128 * 2**20
    spare_files: int = 4

    def merged_count(self, spark: SparkSession, partition_dir: str) -> int | None:
        """Return the partition's target file count, or None if it needs no compaction."""
        file_count, total_bytes = storage.folder_size(spark, partition_dir)
        target_count = max(math.ceil(total_bytes / self.target_bytes), 1)
        return (
            target_count if file_count >= 2 * target_count + self.spare_files else None
        )
