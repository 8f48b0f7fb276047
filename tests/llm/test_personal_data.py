"""Tests for the semi-Markov CRF and PII detection. All PII in this file is synthetic."""

import re
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from celldrift.llm import personal_data
from celldrift.llm.personal_examples import made_up_sentence
from celldrift.llm.personal_features import (
    ANCHOR,
    MAX_BLANKS,
    MAX_CHARS,
    MAX_TOKENS,
    PATTERNS,
    iter_passages,
)
from celldrift.llm.queries import read_corpus_table
from celldrift.llm.semi_crf import Lattice, SemiCrf
from celldrift.llm.spans import find_pattern_spans
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, random_text


def is_card(text: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", text)][::-1]
    luhn_sum = sum(digits[::2]) + sum(2 * d - 9 * (d > 4) for d in digits[1::2])
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(re.findall("[0-9]", text)) <= 15,
    ),
}
FRAGMENTS = [
    *".-+@ (_a0é٣",
    "a@b.c",
    "1.2",
    "255",
    "256",
    "0000000",
    "4111 1111",
    "+1 555",
]


@pytest.fixture(scope="module")
def sample_docs(spark, sample_dir):
    return read_corpus_table(spark, sample_dir)


@pytest.fixture(scope="module")
def model(sample_docs):
    return personal_data.train_without_labels(sample_docs.filter("doc_id % 2 = 0"))


@settings(deadline=None, max_examples=1000, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    expected = [
        (kind, *match.span(), True)
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    assert find_pattern_spans(text, PATTERNS) == sorted(
        expected, key=lambda span: span[1]
    )


@pytest.mark.parametrize("seed", range(40))
def test_best_path_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    candidates = [(start, end) for start in range(5) for end in range(start + 1, 6)]
    candidates = [pair for pair in candidates if pair[1] - pair[0] <= 3]
    features = rng.integers(0, 20, (len(candidates), 2))
    crf = SemiCrf(rng.normal(-(seed % 3) / 2, size=(20, 2)), rng.normal(size=(3, 3)))

    def enumerate_paths(position, prev_label):
        if position == 5:
            yield crf.steps[prev_label, 0], []
            return
        for score, rest in enumerate_paths(position + 1, 0):
            yield score + crf.steps[prev_label, 0], rest
        for feature_ids, (start, end) in zip(features, candidates):
            for label in (1, 2) * (start == position):
                span_score = (
                    crf.steps[prev_label, label]
                    + crf.weights[feature_ids, label - 1].sum()
                )
                for score, rest in enumerate_paths(end, label):
                    yield score + span_score, [(start, end, label), *rest]

    paths = list(enumerate_paths(0, 0))
    lattice = Lattice.of(5, np.array(candidates), features)
    assert crf.best_path(crf.contenders(lattice, np.array(candidates))) == max(paths)[1]
    weights = [
        [
            sum(np.exp(score) for score, path in paths if (*pair, label) in path)
            for label in (1, 2)
        ]
        for pair in candidates
    ]
    normaliser = sum(np.exp(score) for score, _ in paths)
    assert np.allclose(crf.marginals(lattice)[0], np.array(weights) / normaliser)


def precision_and_recall(model, examples) -> tuple[float, float]:
    predicted, expected = set(), set()
    for i, (text, spans) in enumerate(examples):
        predicted |= {
            (i, *span[:3]) for span in personal_data.predict_spans(text, model)
        }
        expected |= {(i, *span[:3]) for span in spans}
    assert len(expected) > 30
    return len(predicted & expected) / len(predicted), len(predicted & expected) / len(
        expected
    )


def test_model_precision_and_recall_on_held_out_sentences(model):
    held_out = [made_up_sentence(f"held out {i}") for i in range(500)]
    assert min(precision_and_recall(model, held_out)) >= 0.95


def test_model_precision_and_recall_on_held_out_documents(model, sample_docs):
    texts = [row.text for row in sample_docs.filter("doc_id % 2 = 1").collect()]
    held_out = [(text, find_pattern_spans(text, PATTERNS)) for text in texts]
    assert min(precision_and_recall(model, held_out)) >= 0.95


def test_model_detects_pii_missed_by_patterns_and_ignores_other_numbers(spark, model):
    expected = {
        "Please call (415) 555-0134 after six.": [("phone", "(415) 555-0134", False)],
        "Write to jo at example dot org today": [
            ("email", "jo at example dot org", False)
        ],
        "😀 from jo@example.org, thanks": [("email", "jo@example.org", True)],
        "Pay with 4111 1111 1111 1111 12 times": [
            ("card", "4111 1111 1111 1111", False)
        ],
        "Version 3.11.2 of 2024-03-18 costs $1,299.00, up 12% since 1999.": [],
        "We meet at 10:30 in room 4111111111111112 on the dot.": [],
    }
    scanned = personal_data.with_pii_spans(
        make_documents(spark, enumerate(expected)), model
    )
    actual = {
        row.text: [(s.kind, row.text[s.start : s.end], s.by_pattern) for s in row.spans]
        for row in scanned.collect()
    }
    assert actual == expected


def test_preserves_edge_case_rows_and_scans_long_text_fully(spark, model):
    long_text = (
        f"{'a' * 300_000} {'7' * 100_000}.1.1.1 {random_text(9, 20_000)} jo@example.org"
    )
    docs = make_documents(spark, [*EDGE_CASE_ROWS, (999, long_text)])
    scanned = personal_data.with_pii_spans(docs, model).collect()
    assert len(scanned) == len(EDGE_CASE_ROWS) + 1 and {
        row.kept for row in scanned
    } == {"extra"}
    actual = [
        (row.doc_id, span.kind, span.end) for row in scanned for span in row.spans
    ]
    assert actual == [(999, "email", len(long_text))]


LONG_LINES = {
    "sentences": " ".join(made_up_sentence(f"long line {i}")[0] for i in range(150)),
    "two digits": " ".join(map(str, np.random.default_rng(0).integers(10, 100, 6000))),
    "all tied": "4242 " * 3500,
}


@pytest.mark.parametrize("kind", LONG_LINES)
def test_spans_are_disjoint_and_independent_of_window_size(model, kind):
    line = LONG_LINES[kind].replace("\n", " ")
    expected = personal_data.predict_spans(line, model, len(line))
    assert len(expected) > 50
    assert all(left.end <= right.start for left, right in zip(expected, expected[1:]))
    for window in (5, 97, 1000):
        assert personal_data.predict_spans(line, model, window) == expected


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(st.sampled_from([*FRAGMENTS, "  ", " dot ", "x" * 40]), max_size=14).map(
        "".join
    )
)
def test_candidate_spans_match_brute_force(text):
    line = f"{text[:90]} 1"
    tokens = list(re.finditer(r"[^\W_]+|\S", line))
    expected = [
        [first.start(), last.end()]
        for i, first in enumerate(tokens)
        for last in tokens[i : i + MAX_TOKENS]
        if (first[0].isalnum() or first[0] in "+(") and last[0].isalnum()
        if ANCHOR.search(value := line[first.start() : last.end()])
        if len(value) <= MAX_CHARS and len(value.split()) <= MAX_BLANKS + 1
    ]
    assert [
        span for _, passage in iter_passages(line, 4) for span in passage.spans.tolist()
    ] == expected


def test_luhn_feature_is_computed_across_tokens():
    line = " ".join(map(str, np.random.default_rng(1).integers(0, 3000, 300)))
    ((_, passage),) = iter_passages(line, 1000)
    ids_by_class = {}
    for (start, end), feature_ids in zip(passage.spans, passage.lattice().features):
        value = line[start:end]
        ids_by_class.setdefault(
            (len(value.replace(" ", "")), is_card(value)), set()
        ).add(feature_ids[6])
    assert {len(feature_ids) for feature_ids in ids_by_class.values()} == {1}
    assert ids_by_class[16, True] != ids_by_class[16, False]


def test_peak_memory_is_bounded_on_long_numeric_lines(model):
    def measure_peak_bytes(n_numbers: int) -> int:
        line = "12, " * n_numbers + "or call (415) 555-0134"
        tracemalloc.start()
        try:
            assert [
                span.end for span in personal_data.predict_spans(line, model, 256)
            ] == [len(line)]
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_bytes(1000) < 1.5 * measure_peak_bytes(250)


def test_model_predicts_no_spans_without_training_examples(no_docs):
    empty_model = SemiCrf.fit([], 1, 1)
    examples = personal_data.with_pii_spans(no_docs, empty_model)
    assert examples.collect() == []
    untrained = personal_data.train_model(examples)
    assert list(personal_data.predict_spans("call (415) 555-0134", untrained)) == []
