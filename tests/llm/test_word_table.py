"""Tests for encoding documents via the distinct-word lookup table and decoding token IDs."""

import random
from collections import Counter

import pytest

from celldrift.llm.tokenizer import load_tokenizer
from celldrift.llm.word_table import (
    encode_documents,
    with_decoded_text,
    build_word_table,
)
from tests.compare import collect_sorted
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents


def make_edge_case_rows() -> list[tuple[int, str]]:
    """Build texts with every kind of character next to whitespace, letters and contractions."""
    rng = random.Random(0)
    fragments = [
        *" \n\t\u00a0\u3000\u180e\x1f'.,_-1é中",
        "'s",
        "'ll",
        "ab",
        "<|endoftext|>",
    ]
    random_texts = ["".join(rng.choices(fragments, k=300)) for _ in range(30)]
    code_points = [*range(1, 0x3100), *range(0xFE00, 0x10000), *range(0x1E000, 0x1E600)]
    unicode_text = "".join(f" a{chr(code)}'s  {chr(code)} \n" for code in code_points)
    return list(enumerate([*random_texts, unicode_text], start=1000))


@pytest.mark.parametrize("frequent_words", [0, 300])
def test_token_ids_match_reference_tokenizer_and_round_trip(
    spark, byte_bpe, true_ids, frequent_words
):
    rows = EDGE_CASE_ROWS + make_edge_case_rows()
    encoded_df = encode_documents(make_documents(spark, rows), byte_bpe, frequent_words)
    actual = with_decoded_text(encoded_df, byte_bpe).collect()
    expected = Counter(
        (doc_id, tuple(true_ids(text)), text or "") for doc_id, text in rows
    )
    assert Counter((row.doc_id, tuple(row.ids), row.text) for row in actual) == expected


def test_each_distinct_word_is_encoded_once(spark, byte_bpe):
    words_df = build_word_table(
        make_documents(spark, [(1, "to be, or be"), (2, "to be")]), byte_bpe
    )
    expected = [(" be", 3, [307]), (" or", 1, [393]), (",", 1, [11]), ("to", 2, [1462])]
    assert collect_sorted(words_df, "word", "uses", "ids") == expected


def test_decoding_arbitrary_ids_matches_reference_tokenizer(
    spark, byte_bpe, library_bpe
):
    rng = random.Random(1)
    id_lists = [[], [50256, 60000], *(rng.choices(range(300), k=40) for _ in range(50))]
    ids_df = spark.createDataFrame(
        [(ids, "old") for ids in [*id_lists, None, [None, 64]]],
        "ids array<long>, text string",
    )
    texts = [row.text for row in with_decoded_text(ids_df, byte_bpe).collect()]
    assert texts == [
        *library_bpe.decode_batch(id_lists, skip_special_tokens=False),
        "",
        "a",
    ]


def test_rejects_lossy_tokenizer(odd_docs):
    with pytest.raises(ValueError, match="byte-level"):
        encode_documents(odd_docs, load_tokenizer("word_bpe_49k.json"))


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_or_null_input_produces_no_token_ids(spark, byte_bpe, rows):
    decoded_df = with_decoded_text(
        encode_documents(make_documents(spark, rows), byte_bpe), byte_bpe
    )
    assert collect_sorted(decoded_df) == [(1, [], "")] * len(rows)
