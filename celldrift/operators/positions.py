"""Element-wise aggregates over arrays of any length.

Exploding to one row per cell costs about a hundred hash lookups per frame, while one column per
cell requires a fixed pack size and exceeds code generation limits. Blocks of ``BLOCK_SIZE``
positions avoid both problems, using one row per block and one column per position within it.

Aggregates are SQL templates in which ``{0}`` is the element placeholder, such as ``avg(abs({0}))``.
The expressions for a whole block are then sent to the JVM as a single string.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, posexplode_outer

BLOCK_SIZE = 16


def split_into_blocks(df: DataFrame, array_col: str) -> DataFrame:
    """Explode ``array_col`` into one row per block, with its ``offset`` and slice of the array."""
    size_sql = f"array_size({array_col})"
    offsets_sql = f"explode(if({size_sql} > 0, sequence(0, {size_sql} - 1, {BLOCK_SIZE}), NULL)) AS offset"
    block = expr(f"slice({array_col}, offset + 1, {BLOCK_SIZE})")
    return df.selectExpr("*", offsets_sql).withColumn(array_col, block)


def _per_position_sql(block_col: str, agg_template: str) -> str:
    """Build SQL for an array of aggregates at all block positions, even past the block's end."""
    agg_exprs = (
        agg_template.format(f"get({block_col}, {index})") for index in range(BLOCK_SIZE)
    )
    return f"array({', '.join(agg_exprs)})"


def aggregate_by_position(block_col: str, agg_template: str) -> Column:
    """Aggregate each position into an array as long as the longest block in the group."""
    return expr(
        f"slice({_per_position_sql(block_col, agg_template)}, 1, max(array_size({block_col})))"
    )


def collect_sorted_by_position(block_col: str) -> Column:
    """Collect the sorted non-null values at each position. Use only on groups of bounded size."""
    values_sql = (
        f"array_compact(transform(collect_list({block_col}), part -> get(part, i)))"
    )
    return expr(
        f"transform(sequence(0, max(size({block_col})) - 1), i -> sort_array({values_sql}))"
    )


def explode_blocks_to_cells(
    blocks: DataFrame, results_col: str, *field_names: str
) -> DataFrame:
    """Explode ``results_col`` to one row per 1-based ``cell``, with fields as ``field_names``."""
    other_cols = [
        name for name in blocks.columns if name not in (results_col, "offset")
    ]
    return (
        blocks.select(
            *other_cols,
            "offset",
            posexplode_outer(results_col).alias("index", "result"),
        )
        .select(*other_cols, expr("offset + index + 1"), "result.*")
        .toDF(*other_cols, "cell", *field_names)
    )


def aggregate_by_cell(
    df: DataFrame, keys: Sequence[str], array_col: str, **agg_templates: str
) -> DataFrame:
    """Compute the count (``num``) and named aggregates per group and ``cell`` that has values."""
    summary_template = f"struct(count({{0}}), {', '.join(agg_templates.values())})"
    blocks = (
        split_into_blocks(df, array_col)
        .groupBy(*keys, "offset")
        .agg(expr(f"{_per_position_sql(array_col, summary_template)} AS summaries"))
    )
    return explode_blocks_to_cells(blocks, "summaries", "num", *agg_templates).filter(
        "num > 0"
    )


def concat_blocks(results_col: str) -> Column:
    """Return an aggregate that concatenates the blocks in ``results_col`` in offset order."""
    return expr(
        f"flatten(sort_array(collect_list(struct(offset, {results_col}))).{results_col})"
    )
