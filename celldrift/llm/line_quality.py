"""Line-level quality classifier that scores a document by its share of good-quality text."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    col,
    inline,
    xxhash64,
)
from pyspark.sql.types import StructType

from celldrift.llm.line_crf import LineModel, fit_crf
from celldrift.llm.line_features import FEATURES, extract_line_features
from celldrift.llm.relations import bounded_sample
from celldrift.llm.texts import limit_arrow_batch_size, sanitized_text, with_text_fields
from celldrift.operators.dedup import keep_first_per_key

_SCORE_SCHEMA = "score double, n_lines long, bad_lines array<int>"


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings for the line quality model.

    Training uses at most ``sample_lines`` lines from each of ``sample_docs`` documents, which
    bounds driver memory at 60 bytes per line. Scoring always reads all lines.
    """

    sample_docs: int = 8000
    sample_lines: int = 48
    penalty: float = 0.1
    iterations: int = 200


def _sample_examples(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> pa.Table:
    """Collect each sampled document's ``label`` and flattened ``features``, in hash order."""

    def extract_middle_line_features(text: str) -> tuple:
        features = extract_line_features(text).features
        start = max(len(features) - config.sample_lines, 0) // 2
        return (features[start : start + config.sample_lines].ravel(),)

    valid_labels = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .filter(col("label").isin(0, 1))
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    sample = bounded_sample(valid_labels, "doc_id", config.sample_docs)
    texts = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    featurized = with_text_fields(
        texts, "features array<float>", extract_middle_line_features
    ).drop("text")
    examples = keep_first_per_key(featurized, ["doc_id"], "features")
    return examples.withColumn("draw", xxhash64("doc_id")).toArrow().sort_by("draw")


def train_line_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LineModel:
    """Fit the model to ``labels``: rows of ``doc_id`` and ``label``, 1 for good and 0 for bad.

    Each line inherits its document's label. Two of every three documents are then concatenated in
    pairs so that the training sequences include label transitions. Otherwise the model would learn
    that quality never changes within a sequence.

    Invalid labels, conflicting labels and labels without a matching document are ignored, and rows
    are deduplicated by id. With no training examples, the model predicts 0.5 for every line.
    """
    examples = _sample_examples(docs, labels, config)
    doc_features = examples["features"].combine_chunks()
    line_counts = doc_features.value_lengths().to_numpy() // len(FEATURES)
    sequence_ids = 2 * np.arange(len(line_counts)) // 3
    return fit_crf(
        doc_features.flatten().to_numpy().reshape(-1, len(FEATURES)),
        np.repeat(examples["label"].to_numpy(), line_counts),
        np.bincount(np.repeat(sequence_ids, line_counts)),
        config.penalty,
        config.iterations,
    )


def score_texts(texts: pa.Array, model: LineModel) -> pa.StructArray:
    """Score a batch of texts, returning one ``_SCORE_SCHEMA`` struct per text."""
    line_numbers = [np.empty(0, np.int32)]
    char_counts = [np.empty(0)]
    emissions = [np.empty(0)]
    for text in texts:
        lines = extract_line_features(text.as_py())
        line_numbers.append(lines.numbers)
        char_counts.append(lines.chars)
        emissions.append(model.evidence(lines.features))
    line_counts = np.fromiter(map(len, line_numbers[1:]), np.int64)
    line_numbers, char_counts, emissions = map(
        np.concatenate, (line_numbers, char_counts, emissions)
    )
    prob_good = model.marginals(emissions, line_counts)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(
            np.repeat(np.arange(len(texts)), line_counts), values, len(texts)
        )

    scores = sum_per_text(prob_good * char_counts) / np.maximum(
        sum_per_text(char_counts), 1
    )
    offsets = np.append(0, sum_per_text(prob_good < 0.5).cumsum()).astype(np.int32)
    bad_lines = pa.ListArray.from_arrays(offsets, line_numbers[prob_good < 0.5])
    return pa.StructArray.from_arrays(
        [scores, line_counts, bad_lines], names=["score", "n_lines", "bad_lines"]
    )


def with_quality_scores(docs: DataFrame, model: LineModel) -> DataFrame:
    """Add ``score``, the length-weighted mean of each line's probability of being good.

    Also adds ``n_lines``, the number of non-blank lines, and ``bad_lines``, the zero-based indices
    (counting blank lines) of the lines that are more likely bad than good. The score depends only
    on the text.

    Null, empty and blank texts score 0. Long texts are scored in full, in linear time. Each input
    row produces one output row, with or without an id, and identical texts get identical scores.
    Existing columns with the output names are replaced and all others are preserved. An empty
    input returns no rows.
    """
    limit_arrow_batch_size(docs.sparkSession)
    schema = StructType.fromDDL(_SCORE_SCHEMA)

    @arrow_udf(schema)
    def score_udf(texts: pa.Array) -> pa.Array:
        return score_texts(texts, model)

    return docs.drop(*schema.names).select(
        "*", inline(array(score_udf(sanitized_text())))
    )
