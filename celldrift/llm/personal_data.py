"""PII detection using regex patterns for standard formats and a semi-Markov CRF for the rest.

The model detects what the patterns miss, such as national phone numbers, spelled-out email
addresses, IPv6 addresses and card numbers adjacent to other digits.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from celldrift.llm.personal_examples import (
    generate_synthetic_examples,
    pattern_labelled_examples,
)
from celldrift.llm.personal_features import (
    ANCHOR,
    NUM_FEATURES,
    PATTERNS,
    Passage,
    iter_passages,
)
from celldrift.llm.semi_crf import Segment, SemiCrf
from celldrift.llm.spans import Span, find_pattern_spans, merge_spans, with_spans
from celldrift.llm.texts import sanitized_text

PII_KINDS = tuple(PATTERNS)
WINDOW_TOKENS = 2048


def _gold_segments(passage: Passage, spans: list[dict]) -> list[Segment]:
    """Return the passage's candidates that match a labelled span, keeping the first on overlap."""
    labels = {
        (span["start"], span["end"]): PII_KINDS.index(span["kind"]) + 1
        for span in spans
    }
    segments, prev_end = [], 0
    for first, end, span in zip(passage.first, passage.end, passage.spans.tolist()):
        if first >= prev_end and (label := labels.get(tuple(span))):
            segments.append((first, end, label))
            prev_end = end
    return segments


def train_model(
    examples: DataFrame, max_examples: int = 8000, num_shards: int = 6
) -> SemiCrf:
    """Train a model on at most ``max_examples`` rows, each a short ``text`` and its ``spans``.

    Each shard is trained in its own task, and the resulting weights are averaged. Examples are
    sampled, sharded and ordered by hash, so the model is reproducible on any cluster. With no
    examples, the model predicts no entities.
    """

    def fit_shard(shard: pa.Table) -> pa.Table:
        labelled = [
            (passage.lattice(), _gold_segments(passage, row["spans"] or []))
            for row in shard.sort_by("draw").to_pylist()
            for _, passage in iter_passages(row["text"], WINDOW_TOKENS)
            if len(passage.spans)
        ]
        model = SemiCrf.fit(labelled, NUM_FEATURES, len(PII_KINDS))
        params = {
            "weights": [model.weights.tobytes()],
            "steps": [model.steps.tobytes()],
        }
        return pa.table({"shard": shard["shard"][:1], **params})

    hashed = examples.select(
        sanitized_text().alias("text"), "spans", xxhash64("text").alias("draw")
    )
    sample = hashed.orderBy("draw").limit(max_examples)
    sample = sample.withColumn("shard", pmod("draw", lit(num_shards)).cast("int"))
    shards = sample.repartitionById(num_shards, "shard").groupBy("shard")
    shards = sorted(
        shards.applyInArrow(
            fit_shard, "shard int, weights binary, steps binary"
        ).collect()
    )
    if not shards:
        return SemiCrf.fit([], NUM_FEATURES, len(PII_KINDS))
    weights, transitions = (
        np.mean([np.frombuffer(row[name]) for row in shards], axis=0)
        for name in ("weights", "steps")
    )
    return SemiCrf(
        weights.reshape(NUM_FEATURES, -1), transitions.reshape(len(PII_KINDS) + 1, -1)
    )


def train_without_labels(
    docs: DataFrame, sample_docs: int = 4000, num_sentences: int = 3000
) -> SemiCrf:
    """Train on synthetic sentences and on excerpts from at most ``sample_docs`` documents."""
    synthetic = generate_synthetic_examples(docs.sparkSession, num_sentences)
    examples = pattern_labelled_examples(docs, sample_docs).unionByName(synthetic)
    return train_model(examples, sample_docs + num_sentences)


def predict_spans(
    text: str, model: SemiCrf, window_size: int = WINDOW_TOKENS
) -> list[Span]:
    """Return the non-overlapping entity spans in the most probable labelling of the full text.

    Features are built ``window_size`` tokens at a time to bound memory. This does not affect the
    result, because a single best-path search runs across all windows.
    """
    candidates = itertools.chain.from_iterable(
        model.contenders(passage.lattice(), passage.spans, offset)
        for offset, passage in iter_passages(text, window_size)
    )
    return [
        Span(PII_KINDS[label - 1], start, end)
        for start, end, label in model.best_path(candidates)
    ]


def with_pii_spans(
    docs: DataFrame, model: SemiCrf, mask: str | None = None
) -> DataFrame:
    """Add the ``spans`` of email addresses, IP addresses, card numbers and phone numbers.

    All pattern matches are kept, and the model adds entities that no match covers. If ``mask`` is
    given, it replaces each span in ``text``.

    Null and empty texts have no spans, and long texts are labelled in full. All rows are returned,
    including duplicates. An existing ``spans`` column is replaced and all other columns are
    preserved. An empty input returns no rows. No text is shuffled.
    """

    def find_pii_spans(text: str) -> list[Span]:
        if not ANCHOR.search(text):
            return []
        spans = merge_spans(
            find_pattern_spans(text, PATTERNS), predict_spans(text, model)
        )
        return sorted(spans, key=lambda span: (span.start, PII_KINDS.index(span.kind)))

    return with_spans(docs, find_pii_spans, mask)
