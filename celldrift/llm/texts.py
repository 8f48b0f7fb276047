"""Helpers for sanitizing document text and deriving columns from it with Arrow UDFs."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    inline,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

_ARROW_BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 8 * 2**20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the session's maximum Arrow batch size unless it is already configured.

    Text data fills the default 64 MB batches, and both the JVM and Python hold several times that
    off-heap. Evaluation is lazy, so the setting must remain in place after the call returns.
    """
    if spark.conf.get(_ARROW_BATCH_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_CONF, _ARROW_BATCH_BYTES)


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8("text"), lit(""))


def with_text_fields(
    docs: DataFrame, schema_ddl: str, func: Callable[..., tuple], *extra_cols: Column
) -> DataFrame:
    """Add the ``schema_ddl`` columns by applying ``func`` to each text, replacing existing ones.

    Only the text and ``extra_cols`` are sent to Python, in Arrow batches; the other columns stay
    in the JVM.
    """
    limit_arrow_batch_size(docs.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def compute_fields(*columns: pa.Array) -> pa.Array:
        rows = ([value.as_py() for value in row] for row in zip(*columns))
        return pa.array([func(*row) for row in rows], arrow_type)

    # Use a generator to block predicate pushdown, which would re-evaluate the UDF for each filter.
    new_cols = inline(array(compute_fields(sanitized_text(), *extra_cols)))
    return docs.drop(*schema.names).select("*", new_cols)
