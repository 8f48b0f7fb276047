"""Fill-in-the-middle (FIM) transformation (Bavarian et al., 2022), split on line boundaries.

Each text is split into prefix, middle and suffix, and the middle is moved to the end so that a
left-to-right model learns to infill. All random choices derive from a seed and the ``doc_id``, so
reruns and task retries are deterministic.

Texts are never split into lines. Cumulative per-chunk line counts (cached for shared chunks) locate
the chunk containing a split point, and that chunk's line-end offsets give the position within it.
"""

from __future__ import annotations

import bisect
import itertools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    get,
    left,
    lit,
    sha2,
    split,
    substr,
    substring,
    when,
    zeroifnull,
)

from celldrift.functions.arrays import evaluate_once
from celldrift.llm.content_chunks import (
    ChunkCache,
    ChunkingConfig,
    get_cached_line_ends,
    find_line_ends,
    build_chunk_cache,
    split_chunks,
)
from celldrift.llm.texts import sanitized_text, with_text_fields

_SPLIT_POINT_SCHEMA = (
    "n_lines long, prefix_chars long, middle_chars long, n_chunks long, n_cached long"
)


@dataclass(frozen=True)
class InfillConfig:
    """FIM settings: the seed, the FIM rate, the suffix-first (SPM) rate and the sentinel tokens.

    Sentinels must not overlap themselves or each other, or the output could not be parsed back.
    """

    seed: int = 7
    infill_percent: int = 100
    suffix_first_percent: int = 50
    prefix_mark: str = "<P>"
    suffix_mark: str = "<S>"
    middle_mark: str = "<M>"

    def __post_init__(self) -> None:
        has_nested = any(a in b for a, b in itertools.permutations(self.sentinels, 2))
        suffixes = tuple(
            token[start:] for token in self.sentinels for start in range(1, len(token))
        )
        if has_nested or any(token.startswith(suffixes) for token in self.sentinels):
            raise ValueError(f"The sentinels {self.sentinels} overlap.")

    @property
    def sentinels(self) -> tuple[str, str, str]:
        """The prefix, suffix and middle sentinel tokens, in that order."""
        return self.prefix_mark, self.suffix_mark, self.middle_mark


def find_split_points(
    text: str, draws: tuple[int, int], chunking: ChunkingConfig, cache: ChunkCache
) -> tuple:
    """Return a text's ``_SPLIT_POINT_SCHEMA`` fields. Each random draw selects a line boundary."""
    chunk_line_ends = []
    char_offsets = [0]
    line_offsets = [0]
    n_cached = 0
    for chunk in split_chunks(text, chunking):
        cached = get_cached_line_ends(chunk, cache)
        n_cached += cached is not None
        chunk_line_ends.append(find_line_ends(chunk) if cached is None else cached)
        char_offsets.append(char_offsets[-1] + len(chunk))
        line_offsets.append(line_offsets[-1] + len(chunk_line_ends[-1]))
    n_lines = line_offsets[-1] + (text[-1:] not in ("", "\n"))

    def get_line_end_offset(line_no: int) -> int:
        if not 0 < line_no < n_lines:
            return len(text) if line_no else 0
        chunk_idx = bisect.bisect_left(line_offsets, line_no) - 1
        return (
            char_offsets[chunk_idx]
            + chunk_line_ends[chunk_idx][line_no - line_offsets[chunk_idx] - 1]
        )

    start, end = sorted(get_line_end_offset(draw % (n_lines + 1)) for draw in draws)
    return n_lines, start, end - start, len(chunk_line_ends), n_cached


def _random_draws(seed: int) -> list[Column]:
    """Derive four uint32 values from the SHA-256 of ``<seed>:<doc_id>``; null if the id is null."""
    digest = sha2(concat(lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    return [
        conv(substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)
    ]


def _format_infill(text: Column, infill: InfillConfig) -> Column:
    start = col("prefix_chars")
    end = col("prefix_chars") + col("middle_chars")
    prefix = concat(lit(infill.prefix_mark), left(text, start))
    middle = concat(lit(infill.middle_mark), substr(text, start + 1, end - start))
    suffix = concat(lit(infill.suffix_mark), substr(text, end + 1))
    return (
        when(col("form") == "psm", concat(prefix, suffix, middle))
        .when(col("form") == "spm", concat(suffix, prefix, middle))
        .otherwise(text)
    )


def with_infill(
    docs: DataFrame,
    infill: InfillConfig = InfillConfig(),
    chunking: ChunkingConfig = ChunkingConfig(),
    cache: ChunkCache | None = None,
) -> DataFrame:
    """Add each text's FIM ``output``, its ``form`` (psm, spm or plain) and its split points.

    ``prefix_chars`` and ``middle_chars`` are measured in code points and are null for plain texts.
    ``n_lines`` includes a final line with no trailing newline. ``n_cached`` is the number of cache
    hits among the text's ``n_chunks``; no other column depends on ``cache``, which is built from
    ``docs`` by default.

    A text stays plain if it is null or empty (its output is then empty), contains a sentinel, or
    has a null id. Long texts get no special handling. Each input row yields one output row, and
    duplicate rows are split identically. Existing columns named like the added ones are overwritten
    and all others are preserved. Empty input returns no rows.
    """
    cache = build_chunk_cache(docs, chunking) if cache is None else cache
    broadcast_cache = docs.sparkSession.sparkContext.broadcast(cache)

    def compute_splits(text: str, *draws: int) -> tuple:
        return find_split_points(text, draws, chunking, broadcast_cache.value)

    *split_draws, rate_draw, form_draw = _random_draws(infill.seed)
    should_infill = (sanitized_text() != "") & (rate_draw % 100 < infill.infill_percent)
    for token in infill.sentinels:
        should_infill &= ~sanitized_text().contains(token)
    infill_form = when(form_draw % 100 < infill.suffix_first_percent, "spm").otherwise(
        "psm"
    )
    length_cols = ("prefix_chars", "middle_chars")
    return (
        with_text_fields(
            docs, _SPLIT_POINT_SCHEMA, compute_splits, *map(zeroifnull, split_draws)
        )
        .withColumn("form", when(should_infill, infill_form).otherwise("plain"))
        .withColumns(
            {name: when(col("form") != "plain", col(name)) for name in length_cols}
        )
        .withColumn(
            "output",
            evaluate_once(sanitized_text(), lambda text: _format_infill(text, infill)),
        )
    )


def restore_text(
    output_col: str, form_col: str, infill: InfillConfig = InfillConfig()
) -> Column:
    """Reconstruct the original text using only the output and form columns."""

    def reorder_parts(parts: Column) -> Column:
        first, second, middle = (get(parts, i) for i in (1, 2, 3))
        from_psm = concat(first, middle, second)
        return when(col(form_col) == "psm", from_psm).otherwise(
            concat(second, middle, first)
        )

    sentinel_pattern = "|".join(
        "".join(rf"\x{{{ord(c):x}}}" for c in token) for token in infill.sentinels
    )
    restored = evaluate_once(split(output_col, sentinel_pattern), reorder_parts)
    return when(col(form_col) == "plain", col(output_col)).otherwise(restored)
