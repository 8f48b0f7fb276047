"""CSV and JSON Lines exports for analysts, written so that every value round-trips unchanged."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_size
from pyspark.sql.types import StructType

from celldrift.functions.arrays import element_columns_sql
from celldrift.sources.sinks import isolated_writer
from celldrift.sources.storage import read_marker, write_note

CELL_PREFIX = "U"

_CSV_DIALECT = {"header": True, "escape": '"', "lineSep": "\n"}


def cell_column_count(features: DataFrame, array_col: str) -> int:
    """Return the maximum array length in ``array_col``, or 1 if that is greater."""
    max_length = features.select(F.max(array_size(array_col))).first()[0]
    return max(max_length or 0, 1)


def resolve_cell_column_count(
    features: DataFrame,
    array_col: str,
    folder: str,
    requested_count: int | None,
    max_length: int,
) -> int:
    """Return the cell column count shared by all files in a folder, fixed by its first export.

    Defaults to ``max_length``, the maximum possible length of ``array_col``. Raises ``ValueError``
    if the count is lower than that and an array would not fit.
    """
    spark = features.sparkSession
    marker_path = f"{folder}.cell_columns"
    column_count = int(read_marker(spark, marker_path) or requested_count or max_length)
    if (
        column_count < max_length
        and (required_count := cell_column_count(features, array_col)) > column_count
    ):
        raise ValueError(
            f"A pack has {required_count} cells, but {folder} has columns for {column_count}."
        )
    write_note(spark, marker_path, str(column_count))
    return column_count


def with_cell_columns(features: DataFrame, array_col: str, count: int) -> DataFrame:
    """Replace ``array_col`` with one column per element, ``U1`` to ``U<count>``."""
    return features.selectExpr(
        "*", *element_columns_sql(array_col, CELL_PREFIX, count)
    ).drop(array_col)


def with_cell_array(features: DataFrame, array_col: str, count: int) -> DataFrame:
    """Combine the columns ``U1`` to ``U<count>`` into the array column ``array_col``."""
    cell_cols = [f"{CELL_PREFIX}{cell}" for cell in range(1, count + 1)]
    return features.withColumn(array_col, array(*cell_cols)).drop(*cell_cols)


def write_csv(df: DataFrame, folder: str, mode: str) -> None:
    """Write one CSV file with a header per task. Nulls become empty fields, empty strings ""."""
    isolated_writer(df).options(**_CSV_DIALECT).csv(
        folder, mode=mode, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )


def append_csv(df: DataFrame, folder: str) -> None:
    """Append CSV files to a folder using :func:`write_csv`."""
    write_csv(df, folder, "append")


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read CSV files written by :func:`write_csv`."""
    # Empty fields are always null. A nullValue that never occurs preserves "" as an empty string.
    null_sentinel = uuid.uuid4().hex
    reader = spark.read.schema(schema).options(**_CSV_DIALECT)
    return reader.csv(folder, multiLine=True, nullValue=null_sentinel)


def append_json_lines(df: DataFrame, folder: str) -> None:
    """Append JSON Lines files to a folder. Null array elements keep their positions."""
    isolated_writer(df).json(folder, mode="append")


def read_json_lines(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read JSON Lines files, failing on a malformed record rather than filling it with nulls."""
    return spark.read.schema(schema).json(folder, mode="FAILFAST")
