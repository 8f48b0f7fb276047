"""Partitioned tables in the session catalog, which any reader can query by name.

Values round-trip unchanged, except that an empty string in a partition column reads back as null.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from celldrift.functions.times import Day, as_partition
from celldrift.session import forced_setting
from celldrift.sources.metastore import partition_clause, quote_table_name
from celldrift.sources.storage import checkpoint, resolve_output_folder
from celldrift.sources.tables import is_real_day

_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


def ensure_database(spark: SparkSession, database: str | None) -> str:
    """Create the database if it does not exist and return its name.

    If no name is given, create a uniquely named database in the shared folder.
    """
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_table_name(database)}")
        return database
    database = f"celldrift_{uuid.uuid4().hex}"
    location = resolve_output_folder(spark, None)
    spark.sql(f"CREATE DATABASE {database} LOCATION {{location}}", location=location)
    return database


def build_table_ddl(df: DataFrame, *partition_by: str) -> str:
    """Build the DDL that follows ``CREATE TABLE <name>``, using ``df``'s schema plus ``pt``."""
    column_types = dict(df.dtypes) | {"pt": "string"}
    return (
        f"({', '.join(f'`{column}` {dtype}' for column, dtype in column_types.items())}) USING parquet"
        f" OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({', '.join(partition_by)})"
    )


@dataclass(frozen=True)
class CatalogTable:
    """A table partitioned by ``pt`` and optional extra columns. ``name`` is already quoted."""

    spark: SparkSession
    name: str

    @classmethod
    def like(
        cls, df: DataFrame, database: str, name: str, *extra_partition_cols: str
    ) -> CatalogTable:
        """Return the named table, creating it with ``df``'s schema plus ``pt`` if it is missing."""
        table_name = quote_table_name(database, name)
        ddl = build_table_ddl(df, "pt", *extra_partition_cols)
        df.sparkSession.sql(f"CREATE TABLE IF NOT EXISTS {table_name} {ddl}")
        return cls(df.sparkSession, table_name)

    def read(self) -> DataFrame:
        """Read the whole table."""
        return self.spark.read.table(self.name)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving all others unchanged."""
        # Also set dynamic mode on the session, as an externally created table may lack the option.
        with forced_setting(self.spark, _OVERWRITE_MODE, "dynamic"):
            df.select(self.read().columns).write.insertInto(self.name, overwrite=True)

    def append(self, df: DataFrame) -> None:
        """Append rows without rewriting existing files."""
        df.select(self.read().columns).write.insertInto(self.name)

    def replace_run(self, df: DataFrame, day: Day, **partition_values: object) -> None:
        """Overwrite the partition for ``day`` and ``partition_values``, even if ``df`` is empty."""
        if is_real_day(day):
            target = f"{self.name} {partition_clause(**partition_values, pt=as_partition(day))}"
            aligned_df = df.select(self.read().drop("pt", *partition_values).columns)
            self.spark.sql(
                f"INSERT OVERWRITE {target} SELECT * FROM {{rows}}", rows=aligned_df
            )

    def append_missing(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append only rows whose keys do not already exist in their ``pt`` partition."""
        df = checkpoint(df)
        partitions = [row.pt for row in df.select("pt").distinct().collect()]
        existing_df = self.read().filter(col("pt").isin(partitions))
        self.append(df.join(existing_df, ["pt", *keys], "left_anti"))
