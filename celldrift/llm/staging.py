"""Intermediate tables materialized in shared storage so they survive executor loss."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from celldrift.session import default_setting
from celldrift.sources.storage import ManagedFolder, get_shared_folder

Store = Callable[[DataFrame], DataFrame]

_result_store: ContextVar[Store | None] = ContextVar("result_store", default=None)


def _materialize(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    # Upstream shuffle files are not needed after the write, so delete them without waiting for GC.
    with default_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    ):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` to a new table that is retained for as long as its readers need it."""
    if store := _result_store.get():
        return store(df)
    spark = df.sparkSession
    return _materialize(
        df, f"{ManagedFolder(spark, get_shared_folder(spark), label).path}/rows"
    )


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like :func:`stored` whose tables are deleted when the context exits."""
    folder = ManagedFolder(spark, get_shared_folder(spark), "working")
    table_names: set[str] = set()

    def store(df: DataFrame) -> DataFrame:
        table_names.add(name := f"table-{len(table_names)}")
        return _materialize(df, f"{folder.path}/{name}")

    try:
        yield store
    finally:
        folder.remove(table_names)


@contextmanager
def results_in(store: Store) -> Iterator[None]:
    """Redirect the tables backing operator results to ``store`` within this context.

    This lets a caller that saves those results clean up the tables along with its working tables.
    """
    reset_token = _result_store.set(store)
    try:
        yield
    finally:
        _result_store.reset(reset_token)
