"""Landing zone utilities: list input files and track the loads that ingest them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64

from celldrift.sources import storage

# A file rewritten at the same path is treated as a new file.
FILE_COLUMNS = "path string, bytes long, modified_ms long"


def list_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Recursively list the files under ``paths`` as ``FILE_COLUMNS``, without opening them.

    As elsewhere in Spark, names that start with a dot or an underscore are ignored, so a file
    can be uploaded under such a name and renamed once complete.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = storage.load_paths(spark, reader, paths)
    return files.selectExpr(
        "path", "length bytes", "unix_millis(modificationTime) modified_ms"
    )


def listing_fingerprint(spark: SparkSession, *paths: str) -> str:
    """Return a string that changes when a file under ``paths`` is added, removed or rewritten."""
    file_count, checksum = (
        list_files(spark, *paths).agg(count("*"), bit_xor(xxhash64("*"))).first()
    )
    return f"{file_count}:{checksum}"


@dataclass(frozen=True)
class LoadLog:
    """Commit log for a store's numbered loads, with one marker file per completed step.

    A load is committed by its ``done`` step. Until then it can be retried with the same ID.
    """

    spark: SparkSession
    folder: str

    def last(self, step: str = "done") -> int:
        """Return the ID of the latest load that completed ``step``, or 0 if there is none."""
        return max(
            map(int, storage.list_children(self.spark, f"{self.folder}/{step}")),
            default=0,
        )

    def record(self, load_id: int, step: str = "done") -> None:
        """Record that a load has completed ``step``."""
        storage.write_note(self.spark, f"{self.folder}/{step}/{load_id}", step)
