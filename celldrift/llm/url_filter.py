"""URL allowlists and blocklists, matched with an equi-join on hashes. Runs entirely in the JVM.

A rule is a host plus a path prefix, such as ``example.net/en/``. A URL matches a rule if and only
if one of its host suffixes concatenated with one of its path prefixes equals the rule.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_distinct,
    array_union,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    count_if,
    explode,
    flatten,
    isnull,
    left,
    lit,
    regexp_extract,
    regexp_replace,
    sequence,
    sha2,
    size,
    spark_partition_id,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    unhex,
    when,
)

from celldrift.operators.joins import lookup_join

VERDICTS = ("allow", "block")

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Matches credentials, the port and trailing dots, none of which change the site a host refers to.
_HOST_STRIP_PATTERN = r"(?s)^.*@|(?<!\.)\.*+(:[0-9]*+)?\z"


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _with_hash_prefix(df: DataFrame, column: str, prefix_bytes: int) -> DataFrame:
    """Add the SHA-256 ``digest`` of ``column``, and its leading bytes as ``hash_prefix``."""
    prefix = conv(F.hex(substring("digest", 1, prefix_bytes)), 16, 10).cast("long")
    hashed = df.withColumn("digest", unhex(sha2(column, 256)))
    return hashed.withColumn("hash_prefix", prefix)


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Drop invalid rules, lowercase hosts, and add the host label count and path length."""
    host = substring_index("rule", "/", 1)
    path = substr("rule", F.length(host) + 1)
    return rules.filter(col("verdict").isin(*VERDICTS) & (host != "")).select(
        concat(_ascii_lower(host), path).alias("rule"),
        "verdict",
        size(split(host, r"\.")).alias("labels"),
        F.length(path).alias("path_length"),
    )


def _lookup_expressions(
    host: Column, path: Column, label_counts: list[int], path_lengths: list[int]
) -> Column:
    """Build every host suffix and path prefix combination for the given counts and lengths."""
    counts, lengths = (
        lit(sorted(values)).cast("array<int>")
        for values in (label_counts, path_lengths)
    )
    suffixes = transform(
        counts, lambda count: call_function("substring_index", host, lit("."), -count)
    )
    prefixes = array_distinct(transform(lengths, lambda length: left(path, length)))
    return flatten(
        transform(
            array_distinct(suffixes),
            lambda suffix: transform(prefixes, lambda prefix: concat(suffix, prefix)),
        )
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Classify each page's ``url`` against ``rules``, a table of ``rule`` and ``verdict``.

    Returns ``page_id``, ``host`` (ASCII-lowercased), ``path``, ``rule``, ``verdict`` and
    ``canonical_rule``. A rule matches its host and all subdomains if its path is a prefix of the
    URL's path. The longest match takes precedence, and ties resolve to block. If no rule matches
    the raw URL, ``rule`` is null and any match on the canonical URL is returned as
    ``canonical_rule``. Canonicalisation strips credentials, the port and trailing dots, and fixes
    repeated or missing slashes. If neither form matches, the verdict is ``default``.

    A URL is expanded only to the label counts and path lengths that occur in the rules, so fan-out
    does not depend on URL length. The lookup expressions are joined on the first ``prefix_bytes``
    of their hash, and matches are verified against the full digest.

    A null URL, or one without ``://``, has an empty host and path. Each input row produces one
    output row, including duplicates. Null ids are preserved, other columns are ignored, and empty
    input returns no rows. Rules with no host or an unknown verdict are ignored.
    """
    rules = _normalize_rules(rules)
    label_counts, path_lengths = rules.agg(
        collect_set("labels"), collect_set("path_length")
    ).first()
    hashed_rules = _with_hash_prefix(rules, "rule", prefix_bytes).select(
        "hash_prefix", col("digest").alias("rule_digest"), "rule", "verdict"
    )

    url = coalesce("url", lit(""))
    parsed = pages.select(
        "page_id",
        _ascii_lower(regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
        # Count duplicate rows per partition, so that no single task has to re-expand them all.
        spark_partition_id().alias("part"),
    )
    canonical_host = regexp_replace("host", _HOST_STRIP_PATTERN, "")
    canonical_path = regexp_replace(concat(lit("/"), "path"), "/+", "/")
    canonical = _lookup_expressions(
        canonical_host, canonical_path, label_counts, path_lengths
    )
    # Append one null sentinel per row. It matches no rule and is used to count duplicate rows.
    expressions = array_append(
        array_union("written", canonical), lit(None).cast("string")
    )
    probes = (
        parsed.withColumn(
            "written",
            _lookup_expressions(col("host"), col("path"), label_counts, path_lengths),
        )
        .withColumn("expression", explode(expressions))
        .withColumn("written", array_contains("written", col("expression")))
    )

    candidates = lookup_join(
        _with_hash_prefix(probes, "expression", prefix_bytes),
        hashed_rules,
        "hash_prefix",
        "left",
        "page_id",
    )
    precedence = struct("written", F.length("rule"), "verdict", "rule")
    verified_match = when(col("digest") == col("rule_digest"), precedence)
    best_matches = candidates.groupBy(*parsed.columns).agg(
        F.max(verified_match).alias("best"),
        count_if(isnull("expression")).alias("copies"),
    )
    return best_matches.withColumn("copy", explode(sequence(lit(1), "copies"))).select(
        "page_id",
        "host",
        "path",
        when(col("best.written"), col("best.rule")).alias("rule"),
        coalesce("best.verdict", lit(default)).alias("verdict"),
        when(~col("best.written"), col("best.rule")).alias("canonical_rule"),
    )
