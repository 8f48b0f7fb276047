"""Tests for the line CRF against brute-force enumeration, and for held-out classifier accuracy."""

import itertools
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from celldrift.llm import line_quality, queries
from celldrift.llm.line_crf import LineModel, loss_and_gradient, add_neighbour_features
from celldrift.llm.line_features import FEATURES, extract_line_features
from celldrift.llm.line_quality import (
    TrainingConfig,
    score_texts,
    train_line_model,
    with_quality_scores,
)
from tests.compare import assert_same_table, collect_sorted
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, random_text


def good_text(seed: int, lines: int = 4) -> str:
    return "\n".join(
        f"{random_text(99 * seed + n, 8 + seed % 30).capitalize()}."
        for n in range(lines)
    )


def bad_text(seed: int, lines: int = 4) -> str:
    # Deliberately corrupt the test text with symbols, upper case or repeated words.
    corrupt = (
        lambda word: f"{word}$#",
        str.upper,
        lambda word: f"{word} {word} {word}",
    )[seed % 3]
    clean_lines = good_text(seed, lines).split("\n")
    return "\n".join(" ".join(map(corrupt, line.split())) for line in clean_lines)


EXAMPLES = [(n, (good_text if n % 4 else bad_text)(n, 1 + n % 7)) for n in range(400)]
LABELS = [(n, int(n % 4 > 0)) for n in range(400)]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


@pytest.fixture(scope="module")
def model(spark) -> LineModel:
    return train_line_model(
        make_documents(spark, EXAMPLES), make_labels_df(spark, LABELS)
    )


def enumerate_labellings(unary_scores, coupling) -> tuple[np.ndarray, np.ndarray]:
    labellings = np.array(list(itertools.product((0, 1), repeat=len(unary_scores))))
    potentials = np.exp(
        labellings @ unary_scores + coupling * (np.diff(labellings) == 0).sum(axis=1)
    )
    return labellings, potentials / potentials.sum()


@pytest.mark.parametrize("coupling", [-1.0, 0.0, 2.5])
def test_marginals_match_brute_force(coupling):
    rng = np.random.default_rng(1)
    lengths = np.array([3, 0, 1, 8, 2, 0])
    chains = [rng.normal(0, 2, length) for length in lengths]
    enumerated = (enumerate_labellings(chain, coupling) for chain in chains)
    expected = np.concatenate([probs @ labellings for labellings, probs in enumerated])
    actual = LineModel(np.empty(0), coupling).marginals(np.concatenate(chains), lengths)
    assert actual == pytest.approx(expected)


def test_loss_is_negative_log_likelihood_and_gradient_matches_finite_differences():
    rng = np.random.default_rng(2)
    lengths = np.array([4, 1, 3])
    inputs = add_neighbour_features(rng.normal(size=(8, 2)), lengths)
    is_good = rng.integers(0, 2, 8)
    params = rng.normal(size=10)
    loss, gradient = loss_and_gradient(params, inputs, is_good, lengths)
    likelihood = 1.0
    for chain in np.split(np.arange(8), [4, 5]):
        labellings, probs = enumerate_labellings(
            inputs[chain] @ params[:-1], params[-1]
        )
        likelihood *= probs[(labellings == is_good[chain]).all(axis=1)].item()
    assert loss == pytest.approx(-np.log(likelihood))
    perturbed_losses = [
        loss_and_gradient(params + 1e-7 * u, inputs, is_good, lengths)[0]
        for u in np.eye(10)
    ]
    assert gradient == pytest.approx(
        (np.array(perturbed_losses) - loss) / 1e-7, abs=1e-4
    )


def test_neighbour_features_do_not_cross_chain_boundaries():
    inputs = add_neighbour_features(np.array([[1.0], [2.0], [3.0]]), np.array([2, 1]))
    assert inputs.tolist() == [
        [1, 0, 2, 1, 0, 1],
        [2, 1, 0, 0, 1, 1],
        [3, 0, 0, 1, 1, 1],
    ]


def test_line_features_match_hand_computed_values():
    lines = extract_line_features("Go go go go.\n \n  a1 $ b\nGo go go go.")
    first, second, third = (dict(zip(FEATURES, row)) for row in lines.features)
    assert (lines.numbers.tolist(), lines.chars.tolist()) == ([0, 2, 3], [12, 6, 12])
    assert first["repeated_word_share"] == 0.5 and first["is_repeated_line"] == 1
    assert (first["earlier_phrase_share"], third["earlier_phrase_share"]) == (0, 1)
    assert (
        second["symbol_share"] ** 2 == pytest.approx(1 / 6)
        and not second["ends_sentence"]
    )


def test_bad_lines_are_reported_and_score_is_length_weighted(model):
    for seed in range(600, 630):
        prefix = good_text(seed, 3)
        bad = bad_text(seed + 50, 2)
        suffix = good_text(seed + 99, 3)
        text = f"{prefix}\n\n{bad}\n{suffix}"
        (scored,) = score_texts(pa.array([text]), model).to_pylist()
        assert (scored["n_lines"], scored["bad_lines"]) == (8, [4, 5])
        assert scored["score"] == pytest.approx(1 - len(bad) / len(text), abs=0.1)
        lines = extract_line_features(text)
        labellings, probs = enumerate_labellings(
            model.evidence(lines.features), model.coupling
        )
        assert scored["score"] == pytest.approx(
            np.average(probs @ labellings, 0, lines.chars)
        )


def test_scores_all_edge_case_rows(odd_docs, no_docs, model):
    docs = odd_docs.selectExpr("*", "'mine' AS score", "'mine' AS label")
    scored = with_quality_scores(docs, model)
    rows = scored.select("text", "score").collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and set(docs.columns) < set(scored.columns)
    assert all(0 <= score <= 1 for _, score in rows) and len(set(rows)) == len(
        dict(rows)
    )
    assert {score for text, score in rows if not (text or "").strip()} == {0.0}
    assert with_quality_scores(no_docs, model).collect() == []


def test_training_ignores_invalid_labels_and_duplicates(spark, model):
    docs = make_documents(
        spark, [*EXAMPLES, *EXAMPLES[:50], (500, "x"), (501, "y"), (None, "z")]
    )
    invalid_labels = [(500, 0), (500, 1), (501, None), (501, 7), (None, 1), (777, 0)]
    retrained = train_line_model(
        docs, make_labels_df(spark, [*invalid_labels, *LABELS, *LABELS[:9]])
    )
    assert retrained.weights == pytest.approx(model.weights)


@pytest.mark.parametrize(
    "labels", [[], [(0, 1), (1, 0)]], ids=["none", "of empty texts"]
)
def test_score_is_one_half_without_training_examples(spark, odd_docs, labels):
    untrained = train_line_model(odd_docs, make_labels_df(spark, labels))
    assert score_texts(pa.array(["a\nb"]), untrained)[0]["score"].as_py() == 0.5


def test_training_sample_is_bounded(spark):
    docs = make_documents(spark, EXAMPLES)
    labels = make_labels_df(spark, LABELS)
    sample = line_quality._sample_examples(
        docs, labels, TrainingConfig(sample_docs=30, sample_lines=2)
    )
    assert len(sample) == 30 and max(map(len, sample["features"])) == 2 * len(FEATURES)


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_held_out_recall_is_high_for_both_classes(spark, large_sample_dir):
    labels = pq.read_table(f"{large_sample_dir}/labels.parquet").to_pylist()
    scores = queries.document_quality_scores(spark, large_sample_dir)
    predicted = dict(collect_sorted(scores.filter("held_out"), "doc_id", "predicted"))
    held_out = [row for row in labels if is_held_out(row["doc_id"])]
    for quality in (0, 1):
        class_predictions = [
            predicted[row["doc_id"]] for row in held_out if row["quality"] == quality
        ]
        assert class_predictions.count(quality) >= 0.97 * len(class_predictions) > 100


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    for row in labels:
        row["quality"] ^= is_held_out(row["doc_id"])
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{sample_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    flipped = queries.document_quality_scores(spark, str(tmp_path))
    assert_same_table(flipped, queries.document_quality_scores(spark, sample_dir))
