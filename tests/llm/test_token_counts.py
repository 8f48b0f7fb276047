"""Tests for token counting and the token count cache."""

import os
from collections import Counter

import sentencepiece
from pyspark.sql.functions import trim

from celldrift.llm.queries import PIECE_BPE
from celldrift.llm.token_counts import count_tokens
from celldrift.llm.tokenizer import load_tokenizer
from tests.compare import list_data_files, collect_sorted
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents


def test_edge_case_counts_match_sentencepiece_with_one_cache_entry_per_text(
    spark, odd_docs, tmp_path
):
    model_path = os.path.join(os.environ["TOKENIZER_DIR"], PIECE_BPE)
    encode = sentencepiece.SentencePieceProcessor(model_file=model_path).encode
    texts = [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    counts = count_tokens(odd_docs, load_tokenizer(PIECE_BPE), f"{tmp_path}/cache")
    expected = [
        (doc_id, len(text.encode()), len(encode(text))) for doc_id, text in texts
    ]
    assert Counter(map(tuple, counts.collect())) == Counter(expected)
    assert spark.read.parquet(f"{tmp_path}/cache").count() == len(
        {text for _, text in texts}
    )


def test_reruns_encode_only_cache_misses_per_tokenizer(spark, byte_bpe, tmp_path):
    cache_dir = f"{tmp_path}/cache"
    first_batch = make_documents(spark, [(1, "Hello  world"), (2, "Hello  world")])
    count_tokens(first_batch, byte_bpe, cache_dir)
    initial_files = list_data_files(cache_dir)
    assert collect_sorted(count_tokens(first_batch, byte_bpe, cache_dir)) == [
        (1, 12, 3),
        (2, 12, 3),
    ]
    assert list_data_files(cache_dir) == initial_files

    second_batch = make_documents(spark, [(3, "Hello  world"), (4, "Hi")])
    assert collect_sorted(count_tokens(second_batch, byte_bpe, cache_dir)) == [
        (3, 12, 3),
        (4, 2, 1),
    ]
    assert spark.read.parquet(
        cache_dir
    ).count() == 2 and initial_files < list_data_files(cache_dir)
    word_bpe = load_tokenizer("word_bpe_49k.json")
    assert collect_sorted(
        count_tokens(first_batch, word_bpe, cache_dir), "n_tokens"
    ) == [(2,), (2,)]


def test_cache_is_keyed_on_normalised_text(spark, byte_bpe, tmp_path):
    docs = make_documents(spark, [(1, " Hello "), (2, "Hello")])
    counts = count_tokens(docs, byte_bpe, f"{tmp_path}/cache", normalise=trim)
    assert collect_sorted(counts) == [(1, 5, 1), (2, 5, 1)]
    assert spark.read.parquet(f"{tmp_path}/cache").count() == 1


def test_invalid_utf8_counts_as_replacement_character(
    spark, byte_bpe, true_ids, tmp_path
):
    # Deliberately corrupted test data: 0xFF is not valid UTF-8.
    docs = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF' AS STRING) AS text")
    counts = count_tokens(docs, byte_bpe, f"{tmp_path}/cache")
    assert collect_sorted(counts) == [(1, 4, len(true_ids("a\ufffd")))]


def test_empty_input_returns_no_counts(no_docs, byte_bpe, tmp_path):
    assert count_tokens(no_docs, byte_bpe, f"{tmp_path}/cache").collect() == []
