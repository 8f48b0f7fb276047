"""Split texts into words that byte-level BPE encodes independently of each other.

A word includes its leading whitespace and ends at the next whitespace or where punctuation follows
a letter. The tokenizer also splits at these boundaries, regardless of its Unicode version.
"""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa

_OTHER, _BLANK, _LETTER, _PUNCTUATION = range(4)


def _classify_character(character: str) -> int:
    # Unlike Unicode, Python treats these four control characters as whitespace.
    if character.isspace() and character not in "\x1c\x1d\x1e\x1f":
        return _BLANK
    return {"L": _LETTER, "P": _PUNCTUATION}.get(
        unicodedata.category(character)[0], _OTHER
    )


_CHAR_CLASS_TABLE = np.array(
    [_classify_character(chr(code_unit)) for code_unit in range(2**16)], np.uint8
)


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text losslessly into words, stored as offsets into one shared buffer."""
    encoded = texts.cast(pa.binary()).to_pylist()
    data = b"".join(encoded)
    text_offsets = np.cumsum([0, *map(len, encoded)])
    code_units = np.frombuffer(data.decode().encode("utf-16-le"), "<u2")
    # Represent each character by its first UTF-16 code unit and its first UTF-8 byte.
    char_classes = _CHAR_CLASS_TABLE[code_units[(code_units & 0xFC00) != 0xDC00]]
    is_first_byte = (np.frombuffer(data, np.uint8) & 0xC0) != 0x80
    before = char_classes[:-1]
    after = char_classes[1:]
    is_split = (before != _BLANK) & (after == _BLANK) | (before == _LETTER) & (
        after == _PUNCTUATION
    )

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1][is_first_byte[1:]] = is_split
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return pa.ListArray.from_arrays(np.searchsorted(offsets, text_offsets), words)
