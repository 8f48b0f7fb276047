"""SparkSession builder and context managers for temporary config overrides and caching."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One job needs more than the default 100 classes, so streams would recompile every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Fleet-wide streaming state does not fit in executor heap memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Stack of values to restore as active ``forced_setting`` blocks exit, per session and config key.
_saved_settings: dict[tuple[SparkSession, str], list[str]] = {}
_settings_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Omit ``master`` under ``spark-submit``, which supplies it.

    Job results do not depend on the session's time zone or ANSI mode.
    """
    builder = SparkSession.builder.appName("celldrift")
    if master is not None:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def default_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily set a config value, unless it is already set on the session."""
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


@contextmanager
def forced_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a config value, even if it is already set on the session.

    Concurrent threads may force the same value. The original is restored when the last one exits.
    """
    with _settings_lock:
        previous_value = spark.conf.get(key)
        spark.conf.set(key, value)
        _saved_settings.setdefault((spark, key), []).append(previous_value)
    try:
        yield
    finally:
        with _settings_lock:
            spark.conf.set(key, _saved_settings[spark, key].pop())
            if not _saved_settings[spark, key]:
                del _saved_settings[spark, key]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across writes within the block, and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
