"""Helpers for reading tables as streams and running streaming queries."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from celldrift.session import cached
from celldrift.sources import storage
from celldrift.sources.layout import VIN_BUCKETS
from celldrift.sources.schemas import TABLE_SCHEMAS
from celldrift.sources.tables import catalog_name, table_path, with_typed_date


@dataclass(frozen=True)
class StreamOptions:
    """Trigger, batch size and bucketing options for a streaming job.

    ``files_per_batch`` caps the size of a micro-batch. With an ``interval`` such as
    ``"10 minutes"``, the job keeps running on a processing-time trigger. ``vin_buckets`` is the
    number of buckets per table and is fixed by the first run. A batch reads and rewrites only the
    buckets that contain its vehicles.
    """

    files_per_batch: int | None = None
    interval: str | None = None
    vin_buckets: int = VIN_BUCKETS


def read_stream(
    spark: SparkSession, data_dir: str, name: str, options: StreamOptions
) -> DataFrame:
    """Read an input table as a file stream, using its declared schema."""
    # By default Spark skips files over a week older than the newest one, such as backfills.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if options.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", options.files_per_batch)
    if table := catalog_name(data_dir, name):
        return with_typed_date(
            reader.table(table).to(StructType.fromDDL(TABLE_SCHEMAS[name]))
        )
    path = table_path(data_dir, name)
    if storage.is_file(spark, path):
        # The file source requires a directory or a glob, so express a single file as a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return with_typed_date(reader.schema(TABLE_SCHEMAS[name]).parquet(path))


def run_stream(
    writer: DataStreamWriter, table_dir: str, options: StreamOptions
) -> None:
    """Run a streaming query until it terminates, checkpointing next to its output table."""
    writer = writer.option("checkpointLocation", f"{table_dir}.checkpoint")
    if options.interval:
        query = writer.trigger(processingTime=options.interval).start()
    else:
        query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def apply_changes(
    changes: DataFrame,
    batch_fn: Callable[[DataFrame], None],
    table_dir: str,
    options: StreamOptions,
) -> None:
    """Call ``batch_fn`` on each non-empty micro-batch. It must be idempotent."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark 4.1 fails to cache a batch produced by a sort unless it is projected first.
        with cached(batch_df.withColumn("batch_id", lit(batch_id))) as cached_df:
            # Materialize the full batch to commit streaming state; ``batch_fn`` may read only part.
            if cached_df.count():
                batch_fn(cached_df.drop("batch_id"))

    writer = changes.writeStream.outputMode("update").foreachBatch(process_batch)
    run_stream(writer, table_dir, options)
