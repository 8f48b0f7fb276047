"""File utilities that work on any Hadoop-compatible file system."""

from __future__ import annotations

import functools
import logging
import re
import tempfile
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from celldrift.session import default_setting

CHECKPOINT_SETTING = "spark.checkpoint.dir"

logger = logging.getLogger(__name__)


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def as_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, for use by non-Spark readers and writers."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file rather than a directory."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def list_children(spark: SparkSession, folder: str) -> set[str]:
    """Return the entry names in a directory, or an empty set if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return set()
    return {status.getPath().getName() for status in fs.listStatus(hadoop_path)}


def folder_size(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Return the recursive file count and total size in bytes of a directory."""
    fs, hadoop_path = _resolve_path(spark, folder)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def list_day_partitions(spark: SparkSession, table: str) -> list[str]:
    """Return a table's ``pt`` partition values, oldest first."""
    names = list_children(spark, table)
    return sorted(name.removeprefix("pt=") for name in names if name.startswith("pt="))


def copy_folder(spark: SparkSession, source: str, target: str) -> None:
    """Copy a small directory to a path that does not exist yet."""
    copy = spark._jvm.org.apache.hadoop.fs.FileUtil.copy
    delete_source = False
    hadoop_conf = spark._jsc.hadoopConfiguration()
    copy(
        *_resolve_path(spark, source),
        *_resolve_path(spark, target),
        delete_source,
        hadoop_conf,
    )


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write or overwrite a small marker file, for example to record job progress."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Read a marker file written by :func:`write_note`, or return None if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def load_paths(
    spark: SparkSession, reader: DataFrameReader, paths: Iterable[str]
) -> DataFrame:
    """Load files or directories with ``reader``. Paths are literal, not glob patterns."""
    escaped_paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths]
    # By default Spark launches one listing task per path, which costs more than the listing itself.
    parallelism_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    with default_setting(
        spark, parallelism_key, str(spark.sparkContext.defaultParallelism)
    ):
        return reader.load(escaped_paths)


def estimated_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate, which uses input file sizes and ignores filter selectivity."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def has_generator(rows: DataFrame) -> bool:
    """Return whether the plan has a ``Generate`` node, which :func:`estimated_bytes` ignores."""
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    return re.search(r"^[ :+-]*Generate ", plan, re.MULTILINE) is not None


@functools.cache
def _process_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="celldrift-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named in ``spark.checkpoint.dir``.

    Only a local session may leave it unset. It gets a temporary folder that lasts as long as
    the Python process.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    return f"file://{_process_temp_dir().name}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


class ManagedFolder:
    """A directory created and owned by the current run. A run only deletes from directories it owns."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self.spark = spark
        self.path = f"{parent}/{label}-{uuid.uuid4().hex}"
        fs, hadoop_path = _resolve_path(spark, self.path)
        fs.mkdirs(hadoop_path)
        logger.info("Writing to the new folder %s", self.path)

    def remove(self, names: set[str]) -> None:
        """Recursively delete the named entries from this directory."""
        fs, hadoop_path = _resolve_path(self.spark, self.path)
        for status in fs.listStatus(hadoop_path):
            if status.getPath().getName() in names:
                fs.delete(status.getPath(), True)


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise create one under the shared directory."""
    return output_dir or ManagedFolder(spark, get_shared_folder(spark), "output").path
