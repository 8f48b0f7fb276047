"""Secret detection using regexes for known formats and compressibility for unknown ones.

Names and words compress to a few bytes once zstandard is primed with the surrounding code and the
corpus's common identifiers. A generated key matches neither and compresses to about its own length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import regex
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    count,
    explode,
    lit,
    regexp_extract_all,
)

from celldrift.llm.relations import is_most_frequent
from celldrift.llm.spans import (
    Pattern,
    Span,
    find_pattern_spans,
    merge_spans,
    with_spans,
)
from celldrift.llm.staging import working_tables
from celldrift.llm.texts import sanitized_text

# Known formats: an assignment to a sensitive name, a cloud access key, and a long hex string.
PATTERNS = {
    "assign": Pattern(
        regex.compile(
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
        ),
        lambda match: len(match[2]) >= 6,
    ),
    "access": Pattern(regex.compile(r"AKIA[A-Z0-9]{16,}")),
    "hex": Pattern(regex.compile(r"[0-9a-f]{24,}")),
}

_STRING_TAIL = r"[\w+/!#$%^*~-]*+(?:\.[\w+/-]++)*+"
# Signals that a secret may follow: a keyword plus the rest of its identifier (unless that suffix
# could itself be a key), or the username in a URL.
_SECRET_KEYWORD = regex.compile(
    r"(?ai)(?:passw|passphrase|pwd|secret|token|key|credential|auth|bearer|signature|session|cookie"
    rf"|salt)(?:[_-](?=[a-z0-9]{{20}})|{_STRING_TAIL})|://[\w.-]{{0,40}}:"
)
# The last line of a PEM block may be too short to score, so it is matched with the previous line.
_CANDIDATE_STRING = regex.compile(
    rf"(?a)[\w+/!#$%^*~-]{_STRING_TAIL}={{0,2}}(?:\r?\n[\w+/=]{{1,63}}(?=\r?\n-----END))?"
)
# A quoted value in an assignment. Allows any punctuation, but excludes URLs and templates.
_QUOTED_VALUE = regex.compile(
    r"""["']? *+(?:=>|:=|[:=]) *+(["'])\K(?:(?!\1|://|[${]\{)[!-~])++(?=\1)"""
)
# Words joined by case or punctuation, with an optional numeric suffix. Typical of human-written
# names rather than generated keys.
_NAME_LIKE = regex.compile(
    r"(?:[\W_]*+(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}(?![a-z])))++[0-9]{0,4}[\W_]*"
)
# Like _NAME_LIKE, but allows short numbers and versions between words, as in URLs and file names.
_WORD_SEQUENCE = regex.compile(
    r"(?:[\W_]*+(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}(?![a-z])|v?[0-9]{1,8}+(?![A-Za-z])))++[\W_]*"
)
# Long consonant runs are rare in words but common in random strings.
_CONSONANT_RUN = regex.compile(r"[b-df-hj-np-tv-xz]{6}|[B-DF-HJ-NP-TV-XZ]{7}")
# An identifier in code or a word in prose, excluding quoted strings and assigned values.
_IDENTIFIER = r"""(?<![\w"'=:/+-])[A-Za-z_]{4,40}+(?![\w"'/+])"""

# Common source code words, prepended to every frame so that zstandard encodes letters at their
# typical frequencies even when the context is short.
_CODE_WORDS = b"""
access account address application argument attribute authentication authorization buffer cache
callback certificate change class client config connection content context create current database
default delete directory encoding environment error example exception factory filename format
function generate handler header identifier import index instance interface length manager message
method module name number object option parameter password path placeholder private property
provider public refresh replace request resource response result return secret server service
session settings signature source storage string token type update user validate value your
"""


@dataclass(frozen=True)
class NoveltyRules:
    """Candidate selection, context size and reporting thresholds for compression-based detection.

    Any unseen string has a few bytes of overhead, which matters most for short strings. Word-like
    strings must therefore exceed the length-based threshold by an extra ``worded_bytes``.
    """

    min_length: int = 12
    reach: int = 48
    context: int = 512
    min_bytes_per_char: float = 0.7
    worded_bytes: int = 7


class NoveltyScanner:
    """Scores strings by compressibility, given their context and a dictionary of identifiers."""

    def __init__(
        self, identifiers: Sequence[str], rules: NoveltyRules = NoveltyRules()
    ) -> None:
        # Matches are cheapest near the end of the dictionary, so put common identifiers last.
        self.dictionary = " ".join(reversed(identifiers)).encode()
        self.rules = rules

    @cached_property
    def _compressor(self) -> zstandard.ZstdCompressor:
        zstd_dict = zstandard.ZstdCompressionDict(
            self.dictionary, zstandard.DICT_TYPE_RAWCONTENT
        )
        return zstandard.ZstdCompressor(
            level=6, dict_data=zstd_dict, write_content_size=False
        )

    def marginal_bytes(self, text: str, start: int, end: int) -> int:
        """Return the number of bytes a span adds to the compressed size of its context."""
        candidate = text[start:end]
        margin = self.rules.context
        context = f"{text[end : end + margin]}\n{text[max(0, start - margin) : start]}"
        if not _NAME_LIKE.fullmatch(candidate):
            # Remove other occurrences so a repeated key does not compress against itself.
            context = context.replace(candidate, "")
        baseline = _CODE_WORDS + context.encode()
        compress = self._compressor.compress
        return len(compress(baseline + candidate.encode())) - len(compress(baseline))

    def _is_novel(self, text: str, match: regex.Match) -> bool:
        length = len(match[0])
        if length < self.rules.min_length:
            return False
        is_quoted = text[match.start() - 1] in "\"'"
        is_call = text.startswith("(", match.end())
        if is_call or (not is_quoted and _NAME_LIKE.fullmatch(match[0])):
            return False
        threshold = self.rules.min_bytes_per_char * length
        if _WORD_SEQUENCE.fullmatch(match[0]) and not _CONSONANT_RUN.search(match[0]):
            threshold += self.rules.worded_bytes
        return self.marginal_bytes(text, *match.span()) >= threshold

    def spans(self, text: str) -> Iterator[Span]:
        """Yield high-entropy spans starting within ``rules.reach`` of a keyword or previous span.

        A quoted value assigned to the keyword is scored as a whole before its parts are scored.
        """
        position = 0
        while keyword := _SECRET_KEYWORD.search(text, position):
            position = keyword.end()
            value = _QUOTED_VALUE.match(text, position)
            if (
                value
                and not _NAME_LIKE.fullmatch(value[0])
                and self._is_novel(text, value)
            ):
                yield Span("novel", *value.span())
                position = value.end()
            for candidate in _CANDIDATE_STRING.finditer(text, position):
                if candidate.start() > position + self.rules.reach:
                    break
                if self._is_novel(text, candidate):
                    yield Span("novel", *candidate.span())
                    position = candidate.end()
                elif _SECRET_KEYWORD.search(candidate[0]):
                    # This keyword's window extends further; resume there to avoid scoring twice.
                    break


def find_common_identifiers(docs: DataFrame, limit: int = 8192) -> list[str]:
    """Return up to ``limit`` identifiers with the highest document frequency in the corpus."""
    doc_identifiers = array_distinct(
        regexp_extract_all(sanitized_text(), lit(_IDENTIFIER), 0)
    )
    by_identifier = docs.select(explode(doc_identifiers).alias("identifier")).groupBy(
        "identifier"
    )
    with working_tables(docs.sparkSession) as store:
        counts_df = store(
            by_identifier.agg(count("*").alias("uses")).filter("uses > 1")
        )
        top_rows = counts_df.filter(is_most_frequent(counts_df, limit)).collect()
    return [
        row.identifier
        for row in sorted(top_rows, key=lambda row: (-row.uses, row.identifier))
    ]


def with_secret_spans(
    docs: DataFrame,
    identifiers: Sequence[str] | None = None,
    rules: NoveltyRules = NoveltyRules(),
    mask: str | None = None,
) -> DataFrame:
    """Add a ``spans`` column with each full text's ``PATTERNS`` matches and ``novel`` strings.

    ``identifiers`` are used as the compression dictionary and should be ordered most common first.
    They default to :func:`find_common_identifiers` on the corpus. An assignment's span starts at
    the variable name. If ``mask`` is given, it replaces each span in ``text``.

    Null or empty texts have no spans. All rows, including duplicates, and all columns are
    preserved, except that an existing ``spans`` column is replaced. Empty input returns no rows.
    The text is never shuffled.
    """
    if identifiers is None:
        identifiers = find_common_identifiers(docs)
    scanner = NoveltyScanner(identifiers, rules)

    def find_secrets(text: str) -> list[Span]:
        return merge_spans(find_pattern_spans(text, PATTERNS), scanner.spans(text))

    return with_spans(docs, find_secrets, mask)
