"""Packed token id matrices, stored as NumPy files that a trainer can memory-map.

Each shard is a directory with three files:

* ``ids.npy``: one padded row per sequence;
* ``cu_seqlens.npy``: cumulative segment lengths over the flattened matrix, starting at 0, in the
  format variable-length attention expects. A segment is a document piece or a row's padding;
* ``resets.npy``: a packed bitmask with one bit per token, set where position ids reset to 0.

The Parquet table ``index`` next to the shards has one row per sequence. It is committed last and is
the source of truth for which shards are valid, so files orphaned by a lost executor are never read.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from celldrift.llm.tokenizer import ID_TYPE
from celldrift.sources import storage

INDEX_SCHEMA = (
    "shard string, row int, n_tokens int, doc_ids array<long>, starts array<long>, "
    "cu_seqlens array<int>, ids_crc32 long"
)


@dataclass(frozen=True)
class MatrixLayout:
    """Shape and dtype of the output matrices. ``shard_tokens`` bounds memory use per task."""

    capacity: int
    pad_id: int
    id_type: str = "<u2"
    shard_tokens: int = 2**23


class FreeSpaceTree:
    """Segment tree that indexes open rows by free space for best-fit lookups.

    Leaf ``n`` holds ``n`` if some row has exactly that much free space. Each internal node holds
    the maximum of its leaves.
    """

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.largest = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, row: int, free_space: int) -> None:
        """Insert a row with the given free space."""
        self.rows[free_space].append(row)
        self._refresh(free_space)

    def take(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit row for ``length`` as ``(row, free_space)``, or None if no row fits."""
        if self.largest[1] < length:
            return None
        node = 1
        while node < self.leaves:
            node = 2 * node + (self.largest[2 * node] < length)
        free_space = node - self.leaves
        row = self.rows[free_space].pop()
        self._refresh(free_space)
        return row, free_space

    def _refresh(self, free_space: int) -> None:
        node = self.leaves + free_space
        self.largest[node] = free_space if self.rows[free_space] else 0
        while node := node // 2:
            self.largest[node] = max(self.largest[2 * node], self.largest[2 * node + 1])


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bin-pack pieces and return the piece indices of each row. Ties keep their input order."""
    tree, rows = FreeSpaceTree(capacity), []
    for piece_idx in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        row, free_space = tree.take(lengths[piece_idx]) or (len(rows), capacity)
        if row == len(rows):
            rows.append([])
        rows[row].append(piece_idx)
        tree.add(row, free_space - lengths[piece_idx])
    return rows


def _iter_shards(
    batches: Iterator[pa.RecordBatch], shard_tokens: int
) -> Iterator[list[dict]]:
    """Yield a partition's pieces in groups of about ``shard_tokens`` tokens."""
    pieces, n_tokens = [], 0
    for batch in batches:
        for piece in batch.to_pylist():
            pieces.append(piece)
            n_tokens += piece["length"]
            if n_tokens >= shard_tokens:
                yield pieces
                pieces, n_tokens = [], 0
    if pieces:
        yield pieces


def _pack_shard(
    pieces: list[dict], layout: MatrixLayout
) -> tuple[dict[str, np.ndarray], list[dict]]:
    """Pack pieces into one shard and return its arrays, keyed by name, and its index rows."""
    rows = best_fit_decreasing([piece["length"] for piece in pieces], layout.capacity)
    ids = np.full((len(rows), layout.capacity), layout.pad_id, ID_TYPE)
    resets = np.zeros((len(rows), layout.capacity), bool)
    index_rows = []
    for row, piece_indices in enumerate(rows):
        segments = [pieces[i] for i in piece_indices]
        offsets = np.cumsum(
            [0, *(segment["length"] for segment in segments)], dtype=np.int32
        )
        id_bytes = b"".join(segment["ids"] for segment in segments)
        ids[row, : offsets[-1]] = np.frombuffer(id_bytes, ID_TYPE)
        resets[row, offsets[offsets < layout.capacity]] = True
        index_rows.append(
            {
                "row": row,
                "n_tokens": offsets[-1],
                "doc_ids": [segment["doc_id"] for segment in segments],
                "starts": [segment["start"] for segment in segments],
                "cu_seqlens": offsets,
                "ids_crc32": zlib.crc32(id_bytes),
            }
        )
    if ids.max() > np.iinfo(layout.id_type).max:
        raise ValueError(
            f"The id {ids.max()} does not fit the id_type {layout.id_type}."
        )
    arrays = {
        "ids": ids.astype(layout.id_type),
        "cu_seqlens": np.append(np.flatnonzero(resets), resets.size).astype("<i4"),
        "resets": np.packbits(resets, axis=1),
    }
    return arrays, index_rows


def to_arrow_uri(hadoop_uri: str) -> str:
    """Convert a Hadoop URI to a ``pyarrow.fs`` URI. Raise ValueError for unsupported schemes."""
    scheme, _, rest = hadoop_uri.partition(":")
    if scheme in ("s3a", "s3n"):
        return f"s3:{rest}"
    if scheme not in ("file", "hdfs", "viewfs", "s3", "gs", "abfs", "abfss"):
        raise ValueError(f"Matrix files cannot be written to {scheme} folders.")
    return hadoop_uri


def _save_shard(arrays: dict[str, np.ndarray], shard_uri: str) -> None:
    """Write each array via a unique temp file, so concurrent task attempts cannot interleave."""
    file_system, shard_dir = FileSystem.from_uri(shard_uri)
    file_system.create_dir(shard_dir)
    for name, array in arrays.items():
        temp_path = f"{shard_dir}/.{name}-{uuid.uuid4().hex}"
        with file_system.open_output_stream(temp_path) as stream:
            np.save(stream, array)
        file_system.move(temp_path, f"{shard_dir}/{name}.npy")


def write_matrices(
    pieces: DataFrame, output_dir: str, layout: MatrixLayout
) -> DataFrame:
    """Pack the output of :func:`~.pieces.tokenize_and_split` into shards and return the index.

    Each task packs its own partition into ``output_dir``, one shard at a time, so token ids are
    never shuffled. For each sequence, the index holds its ``shard`` and ``row``, the ``doc_ids`` of
    its pieces and their ``starts`` in those documents, their offsets in the row as ``cu_seqlens``,
    and the count and CRC-32 of its token ids, excluding padding.

    Duplicate pieces are all written, null document ids are preserved, and other columns are
    ignored. Empty input produces an empty index. Fails if ``output_dir`` already has an index.
    """
    spark = pieces.sparkSession
    output_uri = to_arrow_uri(storage.as_uri(spark, output_dir))
    schema = StructType.fromDDL(INDEX_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for shard_idx, shard_pieces in enumerate(
            _iter_shards(batches, layout.shard_tokens)
        ):
            arrays, index_rows = _pack_shard(shard_pieces, layout)
            hasher = xxhash.xxh3_64(arrays["ids"])
            hasher.update(arrays["cu_seqlens"])
            shard_name = (
                f"shard-{partition_id:06d}-{shard_idx:03d}-{hasher.hexdigest()}"
            )
            _save_shard(arrays, f"{output_uri}/{shard_name}")
            rows = [{"shard": shard_name, **entry} for entry in index_rows]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    index = pieces.select("doc_id", "start", "length", "ids").mapInArrow(
        write_partition, schema
    )
    index.write.parquet(f"{output_dir}/index")
    return spark.read.schema(schema).parquet(f"{output_dir}/index")


def load_shard(path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Load a local shard for training: memory-mapped ids, ``cu_seqlens`` and position ids."""
    ids = np.load(f"{path}/ids.npy", mmap_mode="r")
    columns = np.arange(ids.shape[1], dtype=np.int32)
    resets = np.unpackbits(np.load(f"{path}/resets.npy"), axis=1, count=len(columns))
    position_ids = columns - np.maximum.accumulate(resets * columns, axis=1)
    return ids, np.load(f"{path}/cu_seqlens.npy"), position_ids
