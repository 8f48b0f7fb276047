"""Regex patterns, candidate span generation and span-level features for PII detection.

A line of numbers can have several candidates per character, so attributes are computed once per
distinct token and the features of all candidates are derived from prefix sums over them.
"""

from __future__ import annotations

import itertools
import operator
import re
import string
import struct
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import regex

from celldrift.llm.semi_crf import Lattice
from celldrift.llm.spans import Pattern

NUM_FEATURES = 2**17
MAX_TOKENS, MAX_BLANKS, MAX_CHARS = 16, 6, 64

# Every entity contains an anchor, so text that is far from any anchor can be skipped.
ANCHOR = re.compile(r"[0-9@]|dot\b(?<=\bdot)")

_ANCHOR_RADIUS = MAX_CHARS + 32
_ANCHOR_RUN = re.compile(
    rf"(?:{ANCHOR.pattern})(?:[^\n]{{0,{_ANCHOR_RADIUS}}}(?:{ANCHOR.pattern}))*+"
)

# Group 1 is a token with an optional leading space. Words too long for an entity are truncated.
_TOKEN_TRUNCATE_CHARS = MAX_CHARS + 1
_TOKEN = re.compile(
    rf"(\s?(?:[^\W_]{{1,{_TOKEN_TRUNCATE_CHARS}}}|\S))(?:(?<=[^\W_])[^\W_]+)?"
)
# Matches the empty separator token between two candidate regions, which no entity can cross.
_BREAK = re.compile("()")
_NUMBER = re.compile(r"[0-9]+")
_CONNECTOR_WORDS = ("at", "dot")
# Number of context tokens that features use before and after a candidate.
_BEFORE, _AFTER = 3, 2

_TOKEN_ATTRIBUTES = (
    "chars spaced opens closes anchored shape mark mark_bit cue lead lettered links"
    " digits groups over_octet luhn luhn_shifted"
).split()
_TOKEN_ATTRIBUTE_DTYPE = np.dtype([(name, "<i8") for name in _TOKEN_ATTRIBUTES])
_TOKEN_ATTRIBUTE_FORMAT = f"<{len(_TOKEN_ATTRIBUTES)}q"
_TOKEN_CACHE_SIZE = 2**15

# An odd multiplier for hashing, and its inverse modulo 2**64.
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_HASH_BASE_INVERSE = np.uint64(pow(int(_HASH_BASE), -1, 2**64))
# Maps each digit to the digit sum of twice its value, for the Luhn checksum.
_LUHN_DOUBLE_TABLE = str.maketrans("0123456789", "0246813579")


def _extract_digits(text: str) -> str:
    return "".join(_NUMBER.findall(text))


def _luhn_sum(digits: str) -> int:
    weighted = digits[::-2] + digits[-2::-2].translate(_LUHN_DOUBLE_TABLE)
    return sum(weighted.encode()) - ord("0") * len(digits)


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment card numbers."""
    return _luhn_sum(digits) % 10 == 0


def _is_card_number(digits: str) -> bool:
    return 14 <= len(digits) <= 19 and passes_luhn(digits)


def _are_valid_octets(numbers: list[str]) -> bool:
    return all(int(number.lstrip("0")[:4] or 0) <= 255 for number in numbers)


# Patterns for the standard PII formats. (*SKIP) does not change the matches, but prevents the regex
# engine from retrying at every character of a long run.
PATTERNS = {
    "email": Pattern(
        regex.compile(r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
    ),
    "ip": Pattern(
        regex.compile(r"[0-9]+(*SKIP)(?:\.[0-9]+){3}"),
        lambda match: _are_valid_octets(match[0].split(".")),
    ),
    "card": Pattern(
        regex.compile(r"[0-9]++(?:[ -][0-9]++)*+"),
        lambda match: _is_card_number(_extract_digits(match[0])),
    ),
    "phone": Pattern(
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda match: 10 <= len(_extract_digits(match[0])) <= 15,
    ),
}


def _token_shape(token: str) -> str:
    if not token.isalnum():
        return token
    if token.isdigit():
        return "9"
    if token.lower() in _CONNECTOR_WORDS:
        return token.lower()
    return "a" if token.isalpha() else "x"


def _hash_text(text: str) -> int:
    return zlib.crc32(text.encode())


def _encode_token_attributes(raw_token: str) -> bytes:
    """Pack a token's ``_TOKEN_ATTRIBUTES`` into bytes, using 0 for those that do not apply."""
    token = raw_token.lstrip()
    word = token.lower()
    is_word = token.isalnum()
    numbers = _NUMBER.findall(token)
    shape = _token_shape(token)
    digits = "".join(numbers)
    return struct.pack(
        _TOKEN_ATTRIBUTE_FORMAT,
        len(token),
        token != raw_token,
        is_word or token in ("+", "("),
        is_word,
        bool(ANCHOR.search(word)),
        _hash_text(shape),
        0 if is_word else _hash_text(token),
        0 if is_word else 1 << (string.punctuation.find(token) + 1),
        _hash_text(word) if word.isalpha() else 0,
        "0+(".find(token[:1]) + 1,
        bool(shape.strip("9+().-")),
        (word == "@") + ((word == "at") << 8) + ((word == "dot") << 16),
        len(digits),
        zlib.crc32(bytes(map(len, numbers))),
        not _are_valid_octets(numbers),
        _luhn_sum(digits),
        _luhn_sum(digits + "0"),
    )


class _TokenAttributeCache(dict):
    """Memoize :func:`_encode_token_attributes`.

    Unlike ``functools.cache``, this cache can be pickled by value and sent to executors.
    """

    def __missing__(self, raw_token: str) -> bytes:
        if len(self) >= _TOKEN_CACHE_SIZE:
            self.clear()
        return self.setdefault(raw_token, _encode_token_attributes(raw_token))


_token_attribute_cache = _TokenAttributeCache()


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums of ``values``, followed by the total."""
    sums = np.zeros(len(values) + 1, values.dtype)
    np.cumsum(values, out=sums[1:])
    return sums


def _range_sums(values: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    sums = _prefix_sums(values)
    return sums[end] - sums[first]


class _RangeHasher:
    """Position-independent polynomial hash of the sequence of nonzero codes in any range."""

    def __init__(self, codes: np.ndarray) -> None:
        is_nonzero = np.append(False, codes != 0)
        self.sums = _prefix_sums(
            codes.astype(np.uint64) * np.where(is_nonzero, _HASH_BASE, 1).cumprod()[1:]
        )
        self.shifts = np.where(is_nonzero, _HASH_BASE_INVERSE, 1).cumprod()

    def of(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[first]) * self.shifts[first]


def _hash_features(
    features: Sequence[Sequence[np.ndarray]], num_candidates: int
) -> np.ndarray:
    """Return a row of hashed feature indices per candidate. Each feature crosses its arrays."""
    hashes = np.empty((len(features), num_candidates), np.uint64)
    for feature_id, (feature_hash, parts) in enumerate(zip(hashes, features), start=1):
        feature_hash[:] = feature_id << 40
        for part in parts:
            feature_hash += part.astype(np.uint64, copy=False)
            feature_hash *= _HASH_BASE
            feature_hash ^= feature_hash >> 32
    hashes *= _HASH_BASE
    hashes //= 2**64 // NUM_FEATURES
    return hashes.view(np.int64).T


class Passage:
    """A token sequence and the candidate entity spans that start within ``start_range``.

    Candidates are sorted by position. Each covers the token range ``[first, end)``, and its row in
    ``spans`` holds the same range as code point offsets.
    """

    def __init__(
        self, tokens: Sequence[re.Match], start_range: slice = slice(None)
    ) -> None:
        self.length = len(tokens)
        # Pad the end with separator tokens. Negative indices wrap, so this also pads the start.
        tokens = [*tokens, *[_BREAK.match("")] * MAX_TOKENS]
        packed = b"".join(
            map(_token_attribute_cache.__getitem__, map(operator.itemgetter(1), tokens))
        )
        self.traits = attrs = np.frombuffer(packed, _TOKEN_ATTRIBUTE_DTYPE)
        is_break = attrs["chars"] == 0
        self.spaced = attrs["spaced"] | is_break | np.append(True, is_break[:-1])
        ends = np.fromiter(map(re.Match.end, tokens), np.int64, len(tokens))
        starts = ends - attrs["chars"]

        positions = np.arange(self.length)[start_range]
        first = positions[attrs["opens"][positions] > 0, None]
        last = first + np.arange(MAX_TOKENS)
        is_valid = (
            (attrs["closes"][last] > 0)
            & (ends[last] - starts[first] <= MAX_CHARS)
            & (
                _range_sums(self.spaced + MAX_BLANKS * is_break, first + 1, last + 1)
                <= MAX_BLANKS
            )
            & (_range_sums(attrs["anchored"], first, last + 1) > 0)
        )
        self.first = np.broadcast_to(first, is_valid.shape)[is_valid]
        self.end = last[is_valid] + 1
        self.spans = np.column_stack([starts[self.first], ends[self.end - 1]])

    def _passes_luhn(self) -> np.ndarray:
        """Return whether each candidate passes the Luhn checksum.

        Which digits are doubled depends on where the span ends, so both parities are summed.
        """
        attrs = self.traits
        is_odd = self.traits["digits"].cumsum() & 1 == 1
        odd_sums, even_sums = (
            _range_sums(
                np.where(is_aligned, attrs["luhn"], attrs["luhn_shifted"]),
                self.first,
                self.end,
            )
            for is_aligned in (is_odd, ~is_odd)
        )
        return np.where(is_odd[self.end - 1], odd_sums, even_sums) % 10 == 0

    def _surroundings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the context features of each candidate.

        These are the shapes of the tokens attached to its left and right without whitespace, and
        the nearest preceding word within ``_BEFORE`` tokens.
        """
        shapes = self.traits["shape"]
        words = self.traits["cue"]
        positions = np.arange(self.length + 1)
        is_attached = 1 - self.spaced
        before = is_attached[positions] * shapes[positions - 1]
        after = is_attached[positions] * (
            shapes[positions] + ((is_attached * shapes)[positions + 1] << 30)
        )
        prev_word = np.zeros_like(positions)
        for lag in range(_BEFORE, 0, -1):
            prev_word = np.where(
                words[positions - lag] > 0, words[positions - lag], prev_word
            )
        return before[self.first], after[self.end], prev_word[self.first]

    def _features(self) -> np.ndarray:
        attrs = self.traits
        first = self.first
        end = self.end
        # Each token occupies two slots in these sequences: its leading-space flag, then its code.
        shape_hasher, punct_hasher = (
            _RangeHasher(np.column_stack([self.spaced, attrs[name]]).ravel())
            for name in ("shape", "mark")
        )
        low, high = 2 * first + 1, 2 * end
        shape = shape_hasher.of(low, high)
        num_spaces = _range_sums(self.spaced, first + 1, end)
        num_digits, connector_counts, num_lettered, num_invalid_octets = (
            _range_sums(attrs[name], first, end)
            for name in ("digits", "links", "lettered", "over_octet")
        )
        has_letters = num_lettered > 0
        is_card = (num_digits >= 14) & (num_digits <= 19) & self._passes_luhn()
        lookahead_bits = attrs["mark_bit"][
            np.arange(MAX_TOKENS)[:, None] + np.arange(self.length)
        ]
        punct_mask = np.bitwise_or.accumulate(lookahead_bits)[end - first - 1, first]
        before, after, prev_word = self._surroundings()
        features = (
            (),
            (shape,),
            (shape, _RangeHasher(attrs["groups"]).of(first, end)),
            (shape, is_card, num_invalid_octets > 0),
            (punct_hasher.of(low, high), has_letters),
            (punct_mask, num_spaces > 0, has_letters),
            (num_digits, is_card, has_letters),
            (attrs["lead"][first], num_digits, has_letters),
            (connector_counts & 0xFFFF, connector_counts > 0xFFFF, num_spaces),
            (before, shape_hasher.of(low, np.minimum(low + 5, high))),
            (shape_hasher.of(np.maximum(high - 9, low), high), after),
            (before, after),
            (prev_word,),
        )
        return _hash_features(features, len(first))

    def lattice(self) -> Lattice:
        """Build the lattice of candidate spans and their hashed features."""
        return Lattice.of(
            self.length, np.column_stack([self.first, self.end]), self._features()
        )


def find_candidate_regions(text: str) -> Iterator[tuple[int, int]]:
    """Yield the ranges within each line that are within entity length plus context of an anchor."""
    start = end = 0
    for anchor_run in _ANCHOR_RUN.finditer(text):
        first = anchor_run.start()
        last = anchor_run.end() - 1
        region_start = max(0, first - _ANCHOR_RADIUS)
        region_start = max(region_start, text.rfind("\n", region_start, first) + 1)
        if region_start > end:
            yield start, end
            start = region_start
        line_end = text.find("\n", last, last + _ANCHOR_RADIUS)
        end = last + _ANCHOR_RADIUS if line_end < 0 else line_end
    yield start, end


def iter_passages(text: str, window_size: int) -> Iterator[tuple[int, Passage]]:
    """Yield ``(token offset, passage)`` for all candidates, ``window_size`` tokens at a time.

    Passages overlap by the context that features need, so features do not depend on the window.
    """
    separator = [_BREAK.match("")]
    regions = (
        itertools.chain(_TOKEN.finditer(text, *bounds), separator)
        for bounds in find_candidate_regions(text)
    )
    tokens = itertools.chain(
        separator * _BEFORE, itertools.chain.from_iterable(regions)
    )
    buffer = list(itertools.islice(tokens, _BEFORE + window_size + MAX_TOKENS + _AFTER))
    offset = 0
    while len(buffer) > _BEFORE:
        yield offset, Passage(buffer, slice(_BEFORE, _BEFORE + window_size))
        buffer = [*buffer[window_size:], *itertools.islice(tokens, window_size)]
        offset = offset + window_size
