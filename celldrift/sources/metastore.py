"""Helpers for table metadata in the session catalog. No data files are opened."""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


def quote_table_name(*parts: str) -> str:
    """Build a quoted SQL identifier. Dots within a part separate the catalog from the database."""
    names = (name for part in parts for name in part.split("."))
    return ".".join("`" + name.replace("`", "``") + "`" for name in names)


def quoted_text(text: str) -> str:
    """Return ``text`` as an escaped SQL string literal."""
    return "'" + re.sub(r"['\\$]", lambda match: f"\\u{ord(match[0]):04x}", text) + "'"


def partition_clause(**values: object) -> str:
    """Build the SQL ``PARTITION`` clause for a single partition."""
    spec = ", ".join(
        f"{column} = {quoted_text(str(value))}" for column, value in values.items()
    )
    return f"PARTITION ({spec})"


def list_partitions(spark: SparkSession, table: str) -> list[dict[str, str]]:
    """Return the table's partition specs, or an empty list if the catalog tracks none."""
    try:
        rows = spark.sql(f"SHOW PARTITIONS {table}").collect()
    except AnalysisException:
        if spark.catalog.tableExists(table):
            return []
        raise
    return [
        dict(map(unquote, part.split("=")) for part in name.split("/"))
        for (name,) in rows
    ]


def get_location(spark: SparkSession, table: str, **partition: object) -> str:
    """Return the storage location of a table or one of its partitions."""
    target = f"{table} {partition_clause(**partition)}" if partition else table
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {target}").collect()
    return next(row.data_type for row in details if row.col_name == "Location")


def get_properties(spark: SparkSession, table: str) -> dict[str, str]:
    """Return the table properties."""
    return dict(spark.sql(f"SHOW TBLPROPERTIES {table}").collect())


def set_property(spark: SparkSession, table: str, key: str, value: str) -> None:
    """Set a table property."""
    spark.sql(
        f"ALTER TABLE {table} SET TBLPROPERTIES ({quoted_text(key)} = {quoted_text(value)})"
    )


def ensure_managed_table(
    spark: SparkSession, table: str, definition: str, key: str
) -> str:
    """Create a managed table if it is missing and return its ``key`` property, initially empty.

    The property doubles as an ownership marker. An existing table without it was not created by
    this job, so a ``ValueError`` is raised before its data can be overwritten or dropped.
    """
    properties_clause = f"TBLPROPERTIES ({quoted_text(key)} = '')"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} {definition} {properties_clause}")
    if (state := get_properties(spark, table).get(key)) is None:
        raise ValueError(f"The table {table} exists, but was not made by this job.")
    return state
