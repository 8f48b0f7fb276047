"""Screening pass over the multi-index that finds the cells where a vector may have a match.

The number of probes per vector grows with the grid, and almost all probes find nothing. This pass
therefore groups neighbouring cells into *zones* and shuffles each vector once per zone, quantized
to one byte per component. The threshold is relaxed by the maximum angular quantization error, so
screening introduces no false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# Approximate limit on quantized bytes per zone, and the number of zones to use for small tables.
ZONE_BYTES = 2**25
MIN_ZONES = 32
NO_ZONE = -1

_SINGLE_PRECISION_MARGIN = 1e-4

# Each entry of ``stops`` encodes a probe as 2 * cell id, plus 1 if it is the vector's home cell.
_ZONE_PROBE_SCHEMA = "zone int, class_no long, code binary, stops array<int>"


def plan_zones(probe_counts: np.ndarray, dim: int) -> np.ndarray:
    """Assign a zone to each cell in a grid of probe counts, or ``NO_ZONE`` if it has no probes.

    Zones are equally loaded ranges of the Z-order curve, which keeps nearby cells together.
    """
    rows, columns = np.indices(probe_counts.shape, sparse=True)
    bits = range(max(probe_counts.shape).bit_length())
    z_values = sum(
        (2 * (rows >> bit & 1) + (columns >> bit & 1)) << 2 * bit for bit in bits
    )
    order = z_values.argsort(axis=None)
    loads = probe_counts.ravel()
    capacity = max(min(ZONE_BYTES // dim, loads.sum() // MIN_ZONES), 1)
    zones = np.empty(len(loads), np.int32)
    zones[order] = loads[order].cumsum() // capacity
    return np.where(loads > 0, zones, NO_ZONE)


def quantize_int8(vectors: np.ndarray) -> np.ndarray:
    """Scale and round each vector to integers in [-127, 127]. Vectors must be non-zero."""
    vectors = vectors.astype(np.float64)
    return np.rint(vectors / np.abs(vectors).max(axis=1, keepdims=True) * 127).astype(
        np.int8
    )


def may_link(codes: np.ndarray, n_residents: int, threshold: float) -> np.ndarray:
    """Return a mask of the pairs that may reach ``threshold``, allowing for quantization error.

    Every code is compared with each of the last ``n_residents`` codes.
    """
    vectors = codes.astype(np.float32)
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors /= norms
    max_angle_error = math.asin(min(math.sqrt(codes.shape[1]) / 2 / norms.min(), 1))
    min_cosine = (
        math.cos(min(math.acos(threshold) + 2 * max_angle_error, math.pi))
        - _SINGLE_PRECISION_MARGIN
    )
    return vectors @ vectors[-n_residents:].T >= min_cosine


def _flatten_with_parents(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return lists.flatten().to_numpy(), pc.list_parent_indices(lists).to_numpy()


def _build_zone_probes(batch: pa.RecordBatch, zones: np.ndarray) -> pa.RecordBatch:
    cells, row_idx = _flatten_with_parents(batch["visits"])
    probes = 2 * cells + np.diff(row_idx, prepend=-1)
    order = np.lexsort((zones[cells], row_idx))
    order = order[zones[cells[order]] != NO_ZONE]
    row_idx = row_idx[order]
    zone_ids = zones[cells[order]]
    starts = np.flatnonzero(
        np.diff(row_idx, prepend=-1) | np.diff(zone_ids, prepend=NO_ZONE)
    )
    codes = quantize_int8(
        batch["embedding"].flatten().to_numpy().reshape(len(batch), -1)
    )
    return pa.record_batch(
        {
            "zone": zone_ids[starts],
            "class_no": batch["class_no"].take(row_idx[starts]),
            "code": pa.array([code.tobytes() for code in codes]).take(row_idx[starts]),
            "stops": pa.ListArray.from_arrays(
                [*starts, len(order)], probes[order].astype(np.int32)
            ),
        }
    )


def _screen_zone(zone: pa.Table, threshold: float) -> pa.Table:
    probes, row_idx = _flatten_with_parents(zone["stops"].combine_chunks())
    codes = np.frombuffer(b"".join(zone["code"].to_numpy()), np.int8).reshape(
        len(zone), -1
    )
    order = probes.argsort()
    is_candidate = np.zeros(len(probes), bool)
    for probe_idx in np.split(order, np.flatnonzero(np.diff(probes[order] // 2)) + 1):
        if n_residents := int((probes[probe_idx] % 2).sum()):
            is_similar = may_link(codes[row_idx[probe_idx]], n_residents, threshold)
            np.fill_diagonal(is_similar[-n_residents:], False)
            is_candidate[probe_idx] = is_similar.any(axis=1)
            is_candidate[probe_idx[-n_residents:]] |= is_similar.any(axis=0)
    cells = probes[is_candidate].astype(np.int64) // 2
    return pa.table(
        {"class_no": zone["class_no"].take(row_idx[is_candidate]), "grid_cell": cells}
    )


def find_candidate_probes(
    routed: DataFrame, zones: np.ndarray, threshold: float
) -> DataFrame:
    """Return ``class_no`` and ``grid_cell`` for both endpoints of each candidate link in the zones.

    All embeddings must have the same dimension. ``zones`` is broadcast at four bytes per grid cell.
    """
    broadcast_zones = routed.sparkSession.sparkContext.broadcast(zones)

    def assign_zones(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_zone_probes(batch, broadcast_zones.value)
            for batch in batches
            if len(batch)
        )

    projected = routed.select("class_no", "embedding", "visits")
    zone_probes = projected.mapInArrow(assign_zones, _ZONE_PROBE_SCHEMA)
    return zone_probes.groupBy("zone").applyInArrow(
        lambda zone: _screen_zone(zone, threshold), "class_no long, grid_cell long"
    )
