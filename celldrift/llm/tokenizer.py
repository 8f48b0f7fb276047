"""Tokenizers backed by public vocabulary files.

Each file is read once and serialised with the tasks, so executors do not need a local copy.
"""

from __future__ import annotations

import hashlib
import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import sentencepiece
import tiktoken
import tokenizers

ID_TYPE = np.dtype("<u4")

# Pre-tokenization regex for byte-level BPE. The group avoids backtracking in its alternatives.
_SPLIT_PATTERN = (
    r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)


class Tokenizer:
    """Encodes a full text as the underlying library does, without BOS, EOS or padding tokens."""

    library_version = ""

    def __init__(self, content: bytes) -> None:
        self.content = content

    @property
    def version(self) -> str:
        """Digest of the library version and vocabulary file, either of which can change the ids."""
        return hashlib.sha256(self.library_version.encode() + self.content).hexdigest()

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of ``text``."""
        raise NotImplementedError


class SentencePieceTokenizer(Tokenizer):
    """Tokenizer for a SentencePiece ``.model`` file."""

    library_version = sentencepiece.__version__

    @cached_property
    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.content)

    def encode(self, text: str) -> np.ndarray:
        return np.array(self._processor.encode(text), ID_TYPE)


class JsonTokenizer(Tokenizer):
    """Tokenizer for a Hugging Face ``.json`` file. Special tokens in a text map to their ids."""

    library_version = tokenizers.__version__

    @cached_property
    def _tokenizer(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
        )


class ByteBpeTokenizer(JsonTokenizer):
    """Plain byte-level BPE using tiktoken, which produces the same ids five times as fast."""

    def vocabulary(self) -> tuple[dict[bytes, int], dict[str, int]]:
        """Return ordinary token ids keyed by bytes, and special token ids keyed by text."""
        spec = json.loads(self.content)
        special_tokens = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        # The file encodes non-printable bytes as code points starting at U+0100.
        non_printable = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
        byte_decoder = {
            0x100 + offset: byte for offset, byte in enumerate(non_printable)
        }
        ordinary_tokens = {
            token.translate(byte_decoder).encode("latin-1"): token_id
            for token, token_id in spec["model"]["vocab"].items()
            if token not in special_tokens
        }
        return ordinary_tokens, special_tokens

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        ranks, special_tokens = self.vocabulary()
        return tiktoken.Encoding(
            "bytes",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )

    def encode(self, text: str) -> np.ndarray:
        try:
            return self._encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            # tiktoken's regex engine fails on a run of about a million whitespace characters.
            return super().encode(text)


def _is_plain_byte_bpe(spec: dict) -> bool:
    """Check for standard byte-level pre-tokenization, no normalisation and ids in merge order."""
    model = spec["model"]
    splitter = spec["pre_tokenizer"] or {}
    is_plain = (
        (model.get("type"), splitter.get("type"), spec["normalizer"])
        == ("BPE", "ByteLevel", None)
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]
        )
    )
    if not is_plain:
        return False
    special_tokens = {token["content"] for token in spec["added_tokens"]}
    tokens_by_id = sorted(
        model["vocab"].keys() - special_tokens, key=model["vocab"].get
    )
    return tokens_by_id[256:] == [
        "".join(merge).replace(" ", "") for merge in model["merges"]
    ]


def load_tokenizer(file_name: str, folder: str | None = None) -> Tokenizer:
    """Load a tokenizer from ``file_name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            "Pass the folder of the tokenizer files, or set TOKENIZER_DIR."
        )
    content = Path(folder, file_name).read_bytes()
    if file_name.endswith(".model"):
        return SentencePieceTokenizer(content)
    if not file_name.endswith(".json"):
        raise ValueError(f"{file_name} is neither a .model nor a .json file.")
    return (
        ByteBpeTokenizer if _is_plain_byte_bpe(json.loads(content)) else JsonTokenizer
    )(content)
