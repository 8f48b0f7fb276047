"""Helpers for finding, formatting and masking text spans.

Span offsets are zero-based code point indices with an exclusive end. ``by_pattern`` distinguishes
regex matches from spans added by a statistical detector.
"""

from __future__ import annotations

import bisect
import itertools
from collections.abc import Callable, Iterable, Mapping
from typing import NamedTuple

import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, coalesce, concat_ws, transform

from celldrift.llm.texts import with_text_fields
from celldrift.operators.joins import unique_column_name

SPANS_SCHEMA = (
    "spans array<struct<kind string, start long, end long, by_pattern boolean>>"
)


class Span(NamedTuple):
    """The kind and location of a detected substring."""

    kind: str
    start: int
    end: int
    by_pattern: bool = False


class Pattern(NamedTuple):
    """A regular expression and a predicate that validates its matches."""

    expression: regex.Pattern
    accepts: Callable[[regex.Match], bool] = bool


def find_pattern_spans(text: str, patterns: Mapping[str, Pattern]) -> list[Span]:
    """Return each pattern's valid leftmost, non-overlapping matches, by start and pattern order."""
    spans = [
        Span(kind, *match.span(), by_pattern=True)
        for kind, (expression, is_valid) in patterns.items()
        for match in expression.finditer(text)
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span.start)


def merge_spans(pattern_spans: list[Span], extra_spans: Iterable[Span]) -> list[Span]:
    """Merge :func:`find_pattern_spans` results with extra spans none of them contains, by start."""
    starts = [span.start for span in pattern_spans]
    max_ends = list(
        itertools.accumulate((span.end for span in pattern_spans), max, initial=0)
    )
    uncovered = [
        span
        for span in extra_spans
        if max_ends[bisect.bisect_right(starts, span.start)] < span.end
    ]
    return sorted(pattern_spans + uncovered, key=lambda span: span.start)


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    entries = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(entries, ",")


def _mask_spans(text: str, spans: list[Span], mask: str) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += text[cursor : span.start], mask
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


def with_spans(
    docs: DataFrame, find_spans: Callable[[str], list[Span]], mask: str | None
) -> DataFrame:
    """Add a ``spans`` column using ``find_spans``, and replace each span with ``mask`` if given.

    Overlapping spans share one mask, and offsets refer to the original text. Texts without spans,
    including nulls, are left unchanged and are not serialized back from Python.
    """

    def scan(text: str) -> tuple[list[Span], str | None]:
        spans = find_spans(text)
        return spans, (
            _mask_spans(text, spans, mask) if spans and mask is not None else None
        )

    masked_col = unique_column_name("masked", docs)
    scanned_df = with_text_fields(docs, f"{SPANS_SCHEMA}, {masked_col} string", scan)
    return scanned_df.withColumn("text", coalesce(masked_col, "text")).drop(masked_col)
