"""Tokenize documents and split them into pieces that each fit in a training sequence."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from celldrift.llm.texts import limit_arrow_batch_size, sanitized_text
from celldrift.llm.tokenizer import ID_TYPE, Tokenizer

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def tokenize_and_split(
    docs: DataFrame, tokenizer: Tokenizer, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split into pieces of at most ``capacity`` tokens.

    No tokens are dropped, and only a document's first piece can be shorter than ``capacity``.
    ``piece`` is the zero-based piece index, ``start`` is its token offset in the document, and
    ``ids`` holds the token ids as little-endian 32-bit integers.

    A null or empty text yields one piece containing only ``end_id``. Duplicate rows yield duplicate
    pieces, a null ``doc_id`` stays null and other columns are ignored. An empty input returns no
    rows.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    limit_arrow_batch_size(docs.sparkSession)
    schema = StructType.fromDDL(PIECE_SCHEMA)
    row_type = to_arrow_type(schema)

    def split_document(doc_id: int | None, text: str) -> Iterator[tuple]:
        ids = np.concatenate(
            [tokenizer.encode(text), np.array([end_id], ID_TYPE)], dtype=ID_TYPE
        )
        first_length = (len(ids) - 1) % capacity + 1
        for piece_index, end in enumerate(range(first_length, len(ids) + 1, capacity)):
            start = max(0, end - capacity)
            yield doc_id, piece_index, start, end - start, ids[start:end].tobytes()

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                piece
                for doc_id, text in zip(*batch.columns)
                for piece in split_document(doc_id.as_py(), text.as_py())
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    texts = docs.select(col("doc_id").cast("long"), sanitized_text().alias("text"))
    return texts.mapInArrow(split_batches, schema)
