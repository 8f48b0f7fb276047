"""Document quality rules, and rejection of hosts with high failure rates.

Each host's failure rate is shrunk towards the mean of all hosts using a fitted beta prior. Two
failing pages are therefore too little evidence to reject a host, whereas two thousand are enough.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    lower,
    nullif,
    regexp_extract,
    sqrt,
    var_pop,
)

from celldrift.llm.staging import stored
from celldrift.llm.texts import with_text_fields
from celldrift.operators.joins import lookup_join

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)

# Word separators, and symbols that indicate markup or spam.
_WHITESPACE = b" \t\n\x0b\x0c\r"
_SYMBOLS = b"#*$%&|<>"

# Minimum and maximum prior strength, as a pseudo-count of documents.
_PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document quality and for a host's failure rate."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.1
    max_dup_line_share: float = 0.5
    max_host_rate: float = 0.5
    host_margin_sigmas: float = 2.0


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by a trigram that occurs more than once."""
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    starts = [i for i, trigram in enumerate(trigrams) if counts[trigram] > 1]
    return 3 + sum(
        min(3, next_start - start) for start, next_start in zip(starts, starts[1:])
    )


def _compute_signals(text: str) -> tuple[int, ...]:
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    spaces, symbols = (
        len(data) - len(data.translate(None, chars))
        for chars in (_WHITESPACE, _SYMBOLS)
    )
    dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len(text) - spaces,
        symbols,
        dup_lines,
        _count_repeated_words(words),
        len(lines),
    )


def with_rule_failures(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add document-level ``SIGNALS`` and two failure flags, replacing columns of the same name.

    ``base_failed``: too few words, or too many words in repeated trigrams.
    ``rules_failed``: ``base_failed``, too many symbols, or too many duplicate lines.
    Null or empty text has no words and fails.
    """
    signals = with_text_fields(
        docs, ", ".join(f"{name} long" for name in SIGNALS), _compute_signals
    )
    word_count = col("n_words")
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * word_count
    base_failed = (word_count < rules.min_words) | too_repetitive
    excess_symbols = col("n_symbols") > rules.max_symbols_per_word * word_count
    excess_dup_lines = col("n_dup_lines") > rules.max_dup_line_share * col("n_lines")
    return signals.withColumns(
        {
            "base_failed": base_failed,
            "rules_failed": base_failed | excess_symbols | excess_dup_lines,
        }
    )


def fit_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to host failure rates by the method of moments; return (mean, strength).

    Hosts are weighted equally so the largest cannot dominate the prior. Sampling variance is
    subtracted from the observed variance; the smaller the remainder, the stronger the prior.
    """
    rate = col("host_failures") / col("host_docs")
    mean, variance, sampling_factor = host_stats.agg(
        avg(rate), var_pop(rate), avg(1 / col("host_docs"))
    ).first()
    min_strength, max_strength = _PRIOR_STRENGTH_BOUNDS
    if mean in (None, 0, 1) or sampling_factor == 1:
        return mean or 0.0, min_strength
    correlation = (variance / (mean * (1 - mean)) - sampling_factor) / (
        1 - sampling_factor
    )
    return mean, max(min_strength, 1 / max(correlation, 1 / (max_strength + 1)) - 1)


def compute_host_verdicts(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute document and failure counts, smoothed ``host_rate`` and ``host_rejected`` per host.

    A host is rejected if its rate exceeds ``max_host_rate`` by more than ``host_margin_sigmas``
    posterior standard deviations.
    """
    counts = docs.groupBy("host").agg(
        count("*").alias("host_docs"), count_if("rules_failed").alias("host_failures")
    )
    host_stats = stored(counts, "hosts")
    prior_mean, prior_strength = fit_beta_prior(host_stats)
    posterior_strength = col("host_docs") + prior_strength
    rate = (col("host_failures") + prior_mean * prior_strength) / posterior_strength
    margin = rules.host_margin_sigmas * sqrt(
        rate * (1 - rate) / (posterior_strength + 1)
    )
    return host_stats.withColumns(
        {"host_rate": rate, "host_rejected": rate - margin > rules.max_host_rate}
    )


def with_host_verdicts(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Add :func:`compute_host_verdicts` columns and ``kept`` to :func:`with_rule_failures` output.

    A document is kept if it passes all rules and its host is not rejected. ``host_col`` contains a
    case-insensitive domain or URL; documents without one are evaluated on the document rules alone.
    The input is scanned twice: materialize it first if it is narrow, otherwise let Spark recompute
    the signals, which is cheaper than moving the text.

    All rows are counted and returned, including duplicates, and empty input returns no rows.
    Existing columns with the same names as the added ones are replaced.
    """
    domain = regexp_extract(lower(host_col), r"^(?:[a-z]+://)?(?:www\.)?([^/?#]*)", 1)
    docs_with_host = docs.withColumn("host", nullif(domain, lit("")))
    verdicts = compute_host_verdicts(docs_with_host.filter(isnotnull("host")), rules)
    docs_with_host = docs_with_host.drop(*verdicts.drop("host").columns)
    joined = lookup_join(docs_with_host, verdicts, "host", "left", spread_by="doc_id")
    is_rejected = coalesce("host_rejected", lit(False))
    return joined.withColumns(
        {"host_rejected": is_rejected, "kept": ~col("rules_failed") & ~is_rejected}
    )
