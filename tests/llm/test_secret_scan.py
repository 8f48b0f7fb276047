"""Tests for secret detection and masking. All credentials in this file are synthetic."""

import base64
import http.client
import inspect
import random
import re
import smtplib
import ssl
import string
import textwrap
import urllib.request

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from celldrift.llm.secret_scan import (
    PATTERNS,
    NoveltyScanner,
    find_common_identifiers,
    with_secret_spans,
)
from celldrift.llm.spans import find_pattern_spans
from tests.compare import collect_sorted
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, random_text

SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
REFERENCE_PATTERNS = {
    "assign": (
        rf"""(?ai)({SECRET_NAME_PATTERN})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"()(AKIA[A-Z0-9]+)", 20),
    "hex": (r"()([0-9a-f]+)", 24),
}
FRAGMENTS = [
    "ToKen",
    "to\u212aen",
    "api_key",
    "apikey",
    "\u017fecret",
    " ",
    "=",
    ":",
    '"',
    "\n",
]
FRAGMENTS += ["AKIA", "ABCD1234", "0123456789ab", "f", "xyz", "😀"]
KEY = "q7Zr+Vx2LmP9wKd4TnB6"
PASSWORD = "yL7oa@Gz4?B(q&Rk;2w"


def scan_novel_secrets(text, identifiers=()):
    return [
        text[span.start : span.end] for span in NoveltyScanner(identifiers).spans(text)
    ]


@settings(deadline=None, max_examples=500, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    expected = [
        (kind, *match.span(), True)
        for kind, (pattern, min_length) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[2]) >= min_length
    ]
    assert find_pattern_spans(text, PATTERNS) == sorted(
        expected, key=lambda span: span[1]
    )


def test_detects_random_keys_in_sensitive_contexts():
    rng = random.Random(3)
    scanner = NoveltyScanner([])
    templates = [
        "Authorization: Bearer {}",
        "signing_key = '{}'",
        "db://app:{}@host",
        "AUTH={} x",
    ]
    alphanumeric = string.ascii_letters + string.digits
    n_detected = 0
    for trial in range(400):
        alphabet = rng.choice(
            [alphanumeric, alphanumeric + "+/", alphanumeric[26:], "0123456789ABCDEF"]
        )
        key = "".join(rng.choices(alphabet, k=rng.randint(16, 64)))
        text = (
            f"{random_text(trial, trial % 90)}\n{rng.choice(templates).format(key)}\n"
        )
        n_detected += [text[span.start : span.end] for span in scanner.spans(text)] == [
            key
        ]
    assert n_detected >= 0.97 * 400


def test_few_false_positives_on_source_code_with_sensitive_keywords():
    source = "\n".join(
        map(inspect.getsource, (http.client, smtplib, ssl, urllib.request))
    )
    assert (
        len(re.findall("(?i)auth|passw|key", source)) > 300
        and len(scan_novel_secrets(source)) <= 5
    )


def test_novelty_scan_requires_keyword_reports_repeats_and_skips_dictionary_words():
    assert scan_novel_secrets(f"the checksum is {KEY}") == []
    assert scan_novel_secrets(f"auth {KEY}, once more {KEY}") == [KEY, KEY]
    assert scan_novel_secrets("auth = 'your_access_token_placeholder'") == []
    assert scan_novel_secrets("auth = 'xqzvkwjhgfpbmy'") == ["xqzvkwjhgfpbmy"]
    assert scan_novel_secrets("auth = 'xqzvkwjhgfpbmy'", ["xqzvkwjhgfpbmy"]) == []


@pytest.mark.parametrize(
    ("place", "secret"),
    [
        ('password: "{}"', PASSWORD),
        ("{{'db_pwd' => '{}', 'user' => 'app'}}", PASSWORD),
        ("redis://:{}@cache/0", KEY),
        ("use secret_{} here", "spUalBb7LZmrHq2pQXY8HE1V"),
    ],
)
def test_span_covers_entire_secret(place, secret):
    assert scan_novel_secrets(place.format(secret)) == [secret]


@pytest.mark.parametrize(
    "line",
    [
        'author = "jo.doe@example.org"',
        'auth_url = "https://id.io?v=2&x=9"',
        'password: "${DB_PW:?x}"',
        "token_ExpirationIntervalSeconds = 3",
        "auth_header = 'Authorization'",
        "__all__ = ['HTTPPasswordMgr', 'HTTPBasicAuthHandler', 'BaseHTTPServer']",
        "# keys: see https://bugs.example.org/issue25942",
    ],
)
def test_ignores_emails_urls_templates_and_identifiers(line):
    assert scan_novel_secrets(line) == []


@pytest.mark.parametrize("size", [193, 200, 239, 240])
def test_detects_every_line_of_private_key(size):
    lines = textwrap.wrap(
        base64.b64encode(random.Random(size).randbytes(size)).decode(), 64
    )
    pem_block = "\n".join(
        ["-----BEGIN PRIVATE KEY-----", *lines, "-----END PRIVATE KEY-----"]
    )
    assert "\n".join(scan_novel_secrets(pem_block)).split() == lines


def test_candidate_near_multiple_keywords_is_scored_once(monkeypatch):
    scanner, calls = NoveltyScanner([]), []
    monkeypatch.setattr(
        scanner, "marginal_bytes", lambda *args: calls.append(args) or 0
    )
    assert list(scanner.spans(f"{'key ' * 10}{KEY}")) == [] and len(calls) == 1


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.sampled_from(["auth", "my_key", "an", "a" * 20, " " * 20, KEY, KEY[::-1]])
    )
)
def test_novelty_scan_matches_brute_force(words):
    text = " ".join(words)
    scanner = NoveltyScanner([])
    expected, sensitive_until = [], -1
    for word in re.finditer(r"\S+", text):
        cost = scanner.marginal_bytes(text, *word.span())
        is_secret = word.start() <= sensitive_until and 12 <= len(word[0]) <= cost / 0.7
        expected += [word.span()] * is_secret
        if is_secret or word[0] in ("auth", "my_key"):
            sensitive_until = word.end() + 48
    assert [(span.start, span.end) for span in scanner.spans(text)] == expected


def test_common_identifiers_include_shared_names_and_exclude_values(spark):
    code = "open_channel(retries, key='xqzvkwjhgfpbmy') x=leakedvalue"
    docs = make_documents(spark, [(1, code), (2, code), (3, "retries single")])
    assert find_common_identifiers(docs) == ["retries", "open_channel"]


def test_spans_use_code_point_offsets_and_masking_merges_overlaps(spark):
    rows = [
        (1, f"😀 token = {'ab12' * 6} end"),
        (2, f"cookie: {KEY}."),
        (3, None),
        (4, "clean"),
    ]
    scanned = with_secret_spans(
        make_documents(spark, rows), identifiers=[], mask="[REDACTED]"
    )
    spans = {
        row.doc_id: [tuple(span) for span in row.spans] for row in scanned.collect()
    }
    assert spans[1] == [("assign", 2, 34, True), ("hex", 10, 34, True)]
    assert (spans[2], spans[3], spans[4]) == ([("novel", 8, 28, False)], [], [])
    expected = [
        (1, "😀 [REDACTED] end"),
        (2, "cookie: [REDACTED]."),
        (3, None),
        (4, "clean"),
    ]
    assert collect_sorted(scanned, "doc_id", "text") == expected


def test_preserves_edge_case_rows_and_scans_long_text_fully(spark, no_docs):
    long_text = f"{'key' * 50_000} {'secret ' * 20_000} AKIA{'X7' * 8}"
    scanned = with_secret_spans(
        make_documents(spark, [*EDGE_CASE_ROWS, (999, long_text)])
    ).collect()
    assert len(scanned) == len(EDGE_CASE_ROWS) + 1 and {
        row.kept for row in scanned
    } == {"extra"}
    assert [(row.doc_id, row.spans[-1].end) for row in scanned if row.spans] == [
        (999, len(long_text))
    ]
    assert with_secret_spans(no_docs, mask="").collect() == []
