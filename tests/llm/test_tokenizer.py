"""Tests that the tokenizers produce the same token ids as their reference libraries."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from celldrift.llm.tokenizer import ByteBpeTokenizer, JsonTokenizer, load_tokenizer
from tests.llm.corpus import EDGE_CASE_TEXTS

FRAGMENTS = st.sampled_from(
    [" ", "  ", "\n", "'s", "'LL", "the", "12", "<|endoftext|>", "\u00a0"]
)


@settings(deadline=None, max_examples=300, database=None)
@given(st.lists(FRAGMENTS | st.text(max_size=4), max_size=12).map("".join))
def test_fast_encoder_matches_reference_library(byte_bpe, true_ids, text):
    assert byte_bpe.encode(text).tolist() == true_ids(text)


def test_fast_encoder_matches_reference_on_edge_cases_and_full_vocabulary(
    byte_bpe, true_ids
):
    ordinary_tokens, _ = byte_bpe.vocabulary()
    vocabulary_text = b"\n".join(ordinary_tokens).decode(errors="ignore")
    for text in [
        *filter(None, EDGE_CASE_TEXTS),
        vocabulary_text,
        " " * 1_100_000 + "a",
    ]:
        assert byte_bpe.encode(text).tolist() == true_ids(text)


def test_fast_encoder_is_used_only_for_plain_byte_level_bpe(byte_bpe):
    word_bpe = load_tokenizer("word_bpe_49k.json")
    assert type(byte_bpe) is ByteBpeTokenizer and type(word_bpe) is JsonTokenizer
    assert (
        word_bpe.encode("Hello  WORLD").tolist()
        == word_bpe.encode("hello world").tolist()
    )
    assert word_bpe.version != byte_bpe.version


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        load_tokenizer("any.json")
