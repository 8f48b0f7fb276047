"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "ba den er fol gi han is ju ka lom mi nor op qua ri sun ta ul ve wo".split()

# Names that the operators use for output and intermediate columns.
CLASHING_COLUMNS = """
id content salt count spans ids word key length offset piece start host kept n_words n_tokens
component_id n_links rule verdict row rest place
""".split()


def random_text(seed: int, num_words: int = 80) -> str:
    """Generate random words; texts with different seeds share no phrases."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def replace_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "It's  DONE,isn't it?\n\n  We'll see...  \n",
    "École ÉCOLE straße İstanbul \u212a \u00a0\u2003\u0085 x\x1c\x00y",
    "日本語の文、空白なし。😀👩‍👩‍👧 e\u0301 \U00031350's \ufffd",
    "a<|endoftext|>b <|endoftext|> <s> </s> <unk> ▁x <|endoftext|",
    "x" * 30_000,
    " " * 5_000 + "end",
    random_text(1, 40_000),
    random_text(2),
    random_text(2),
]
# The edge-case texts, plus a duplicate row, an ID with two texts, null IDs and min/max int64 IDs.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (100, random_text(3)),
    (100, random_text(3)),
    (101, random_text(4)),
    (101, random_text(5)),
    (None, random_text(6)),
    (None, None),
    (-(2**63), random_text(7)),
    (2**63 - 1, random_text(7)),
]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a column for each name that could collide with an operator's own columns."""
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CLASHING_COLUMNS))


def make_documents(
    spark: SparkSession, rows, default_source: str | None = "site"
) -> DataFrame:
    """Build documents from ``(id, text[, source])`` rows, in three partitions with clashing columns."""
    padded_rows = [(*row, default_source)[:3] for row in rows]
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in padded_rows], schema
    )
    return with_clashing_columns(spark.createDataFrame(table).coalesce(3))


def reference_components(ids, edges) -> dict:
    """Map each ID to the smallest ID in its connected component."""
    components = {node: {node} for node in ids}
    for left, right in edges:
        if right not in components[left]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def run_corpus_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a statement in DuckDB against the documents, pages and benchmark tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "benchmark"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()
