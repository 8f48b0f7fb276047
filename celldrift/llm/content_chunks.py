"""Content-defined chunking, with a cache of line-end offsets for repeated chunks.

A chunk ends where a rolling hash of the preceding characters falls below a threshold. A passage
therefore splits into the same chunks in any position or document, so per-chunk results can be
reused.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, explode, xxhash64

from celldrift.llm.relations import is_most_frequent
from celldrift.llm.staging import working_tables
from celldrift.llm.texts import sanitized_text, with_text_fields

# A gear hash shifts one bit per character, so a 32-bit hash depends on only the last 32 characters.
_HASH_WINDOW = 32
_HASHED_AT_ONCE = 2**20
_LINE_END = re.compile("\n")

# Maps a digest to the chunk's content and the offset after each of its newlines.
ChunkCache = dict[int, tuple[str, Sequence[int]]]


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk sizes in code points, and the number of most frequent chunks to cache.

    After ``least_chars``, each position is a boundary with probability ``1 / spacing``. The cache
    is broadcast and holds at most ``cached_chunks * most_chars`` characters.
    """

    least_chars: int = 64
    spacing: int = 256
    most_chars: int = 1024
    cached_chunks: int = 2**14

    def __post_init__(self) -> None:
        if not 0 < self.least_chars <= self.most_chars or self.spacing < 2:
            raise ValueError(
                "Chunks need a range of positive sizes and a spacing of 2 or more."
            )


def _candidate_boundaries(text: str, spacing: int) -> Iterator[int]:
    """Yield offsets where the rolling hash of the preceding characters is below the threshold."""
    for start in range(0, len(text), _HASHED_AT_ONCE):
        overlap = min(start, _HASH_WINDOW - 1)
        encoded = text[start - overlap : start + _HASHED_AT_ONCE].encode("utf-32-le")
        hashes = (np.frombuffer(encoded, np.uint32) + 1) * 0x9E3779B1
        hashes ^= hashes >> 15
        # Each vectorized pass doubles the window, instead of rolling it one character at a time.
        for span in (1, 2, 4, 8, 16):
            hashes[span:] += hashes[:-span] << span
        yield from (
            np.flatnonzero(hashes[overlap:] < 2**32 // spacing) + start + 1
        ).tolist()


def split_chunks(text: str, config: ChunkingConfig) -> Iterator[str]:
    """Yield non-empty chunks in order. Only the last may be shorter than ``least_chars``."""
    start = 0
    for end in itertools.chain(
        _candidate_boundaries(text, config.spacing), [len(text)]
    ):
        while end - start > config.most_chars:
            yield text[start : (start := start + config.most_chars)]
        if end - start >= config.least_chars or start < end == len(text):
            yield text[start : (start := end)]


def chunk_digest(chunk: str) -> int:
    """Return the chunk's cache key as a signed 64-bit integer."""
    return xxhash.xxh3_64_intdigest(chunk.encode()) - 2**63


def find_line_ends(chunk: str) -> list[int]:
    """Return the offset after each newline in the chunk."""
    return [match.end() for match in _LINE_END.finditer(chunk)]


def get_cached_line_ends(chunk: str, cache: ChunkCache) -> Sequence[int] | None:
    """Return the cached :func:`find_line_ends` result, or None on a miss or hash collision."""
    content, line_ends = cache.get(chunk_digest(chunk), (None, None))
    return line_ends if content == chunk else None


def build_chunk_cache(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> ChunkCache:
    """Count chunks across all documents and cache the line ends of the most repeated ones.

    Only digests are shuffled for the count. Each chunk's content is then read from one document.
    """

    def compute_digests(text: str) -> tuple:
        return ([chunk_digest(chunk) for chunk in split_chunks(text, config)],)

    texts = docs.select("text", xxhash64(sanitized_text()).alias("holder"))
    with working_tables(docs.sparkSession) as materialize:
        repeated_chunks = materialize(
            with_text_fields(texts, "digests array<long>", compute_digests)
            .select("holder", explode("digests").alias("digest"))
            .groupBy("digest")
            .agg(count("*").alias("uses"), F.min("holder").alias("holder"))
            .filter("uses > 1")
        )
        top_chunks = repeated_chunks.filter(
            is_most_frequent(repeated_chunks, config.cached_chunks)
        )
        top_digests = {row.digest for row in top_chunks.collect()}

        def extract_top_chunks(text: str) -> tuple:
            return (
                [
                    c
                    for c in set(split_chunks(text, config))
                    if chunk_digest(c) in top_digests
                ],
            )

        source_texts = texts.join(broadcast(top_chunks), "holder", "left_semi")
        extracted = with_text_fields(
            source_texts, "chunks array<string>", extract_top_chunks
        )
        chunks = extracted.select(explode("chunks").alias("text")).distinct()
        entries = with_text_fields(
            chunks, "ends array<int>", lambda chunk: (find_line_ends(chunk),)
        )
        return {
            chunk_digest(text): (text, line_ends)
            for text, line_ends in entries.collect()
        }
