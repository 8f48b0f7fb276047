"""Helpers for comparing Spark results with DuckDB results and with each other."""

from __future__ import annotations

import contextlib
import io
import math
import re
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from celldrift.sources.schemas import TABLE_SCHEMAS


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a statement in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def same_value(left, right) -> bool:
    """Return whether two values are equal within floating-point tolerance."""
    if isinstance(left, float) and isinstance(right, (float, int)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(same_value, left, right))
    return left == right


def _sorted_rows(table: pa.Table) -> list[tuple]:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _describe_schema(table: pa.Table) -> list[tuple[str, str]]:
    def describe_type(data_type: pa.DataType) -> str:
        return (
            f"list of {data_type.value_type}"
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return [(field.name, describe_type(field.type)) for field in table.schema]


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> int:
    """Assert that column names, types and rows match, ignoring row order; return the row count."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _describe_schema(actual) == _describe_schema(expected)
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or same_value(
            actual_row, expected_row
        ), f"{actual_row}\n!=\n{expected_row}"
    assert len(actual) == len(expected)
    return len(actual)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, selecting only ``columns`` if given."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def list_data_files(directory: str | Path) -> set[Path]:
    """List data files under a directory recursively. Every write generates new file names."""
    return set(Path(directory).rglob("part-*"))


def executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan nodes; reused exchanges have no children."""
    df.collect()
    with contextlib.redirect_stdout(io.StringIO()) as explain_output:
        df.explain("formatted")
    tree, *nodes = re.split(
        r"\n(?=\(\d+\) )", explain_output.getvalue().split("===== Subqueries")[0]
    )
    final_node_ids = set(re.findall(r"\(\d+\)", tree.split("== Initial Plan ==")[0]))
    return "\n".join(node for node in nodes if node.split(" ")[0] in final_node_ids)


def shuffled_columns(plan: str) -> list[str]:
    """Return the input columns of each hash shuffle in an :func:`executed_plan`."""
    return re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: hashpartitioning", plan
    )
