"""Per-line features for the quality model: character composition, shape and repetition.

No feature depends on specific words, so a model transfers across whitespace-delimited languages.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

CHARACTER_CLASSES = (
    "capital",
    "letter",
    "digit",
    "blank",
    "stop",
    "punctuation",
    "symbol",
)
FEATURES = (
    *(f"{char_class}_share" for char_class in CHARACTER_CLASSES),
    "log_chars",
    "log_word_chars",
    "repeated_word_share",
    "repeated_phrase_share",
    "earlier_phrase_share",
    "is_repeated_line",
    "starts_with_capital",
    "ends_sentence",
)

# Punctuation that separates clauses or ends sentences in ordinary prose.
_STOP_PUNCTUATION = ".,。，、"
_SENTENCE_ENDS = tuple('.?!"”。')


def _classify_character(character: str) -> str:
    if character.isspace():
        return "blank"
    if character.isupper():
        return "capital"
    if character in _STOP_PUNCTUATION:
        return "stop"
    class_by_category = {"L": "letter", "M": "letter", "N": "digit", "P": "punctuation"}
    return class_by_category.get(unicodedata.category(character)[0], "symbol")


# Indexed by code point. Code points beyond the BMP are clipped to the last entry, a symbol.
_CHAR_CLASS_TABLE = np.array(
    [CHARACTER_CLASSES.index(_classify_character(chr(code))) for code in range(2**16)],
    np.uint8,
)


class LineFeatures(NamedTuple):
    """Zero-based line numbers, lengths and ``FEATURES`` of a text's non-blank lines."""

    numbers: np.ndarray
    chars: np.ndarray
    features: np.ndarray


def _char_class_ratios(lines: list[str], line_lengths: np.ndarray) -> np.ndarray:
    class_ids = _CHAR_CLASS_TABLE.take(
        np.frombuffer("".join(lines).encode("utf-32-le"), np.int32), mode="clip"
    )
    n_classes = len(CHARACTER_CLASSES)
    bin_ids = np.repeat(np.arange(len(lines)) * n_classes, line_lengths) + class_ids
    return (
        np.bincount(bin_ids, minlength=len(lines) * n_classes).reshape(-1, n_classes)
        / line_lengths[:, None]
    )


def _word_features(lines: list[str]) -> Iterator[tuple]:
    """Yield each line's word count, followed by its features from ``repeated_word_share`` onward."""
    line_counts, seen_trigrams = Counter(lines), set()
    for line in lines:
        words = line.lower().split()
        trigrams = set(map(hash, zip(words, words[1:], words[2:])))
        n_trigrams = max(len(words) - 2, 0)
        n_seen = len(trigrams & seen_trigrams)
        seen_trigrams |= trigrams
        yield (
            len(words),
            1 - len(set(words)) / len(words),
            (n_trigrams - len(trigrams)) / max(n_trigrams, 1),
            n_seen / max(len(trigrams), 1),
            line_counts[line] > 1,
            line[0].isupper(),
            line.endswith(_SENTENCE_ENDS),
        )


def extract_line_features(text: str) -> LineFeatures:
    """Extract features for each non-blank line. The phrase features use word trigrams."""
    lines_by_number = {
        n: line for n, line in enumerate(map(str.strip, text.split("\n"))) if line
    }
    lines = list(lines_by_number.values())
    line_lengths = np.fromiter(map(len, lines), np.int64)
    word_stats = np.fromiter(_word_features(lines), (float, 7))
    # The square root spreads out small ratios, since even a few percent of symbols is a strong signal.
    sqrt_ratios = np.sqrt(_char_class_ratios(lines, line_lengths))
    columns = (
        sqrt_ratios,
        np.log10(line_lengths),
        np.log10(line_lengths / word_stats[:, 0]),
        word_stats[:, 1:],
    )
    return LineFeatures(
        np.fromiter(lines_by_number, np.int32),
        line_lengths,
        np.column_stack(columns).astype("f4"),
    )
