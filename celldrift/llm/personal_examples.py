"""Build training examples for the PII model when the corpus is unlabelled.

Corpus excerpts, weakly labelled by the regex patterns, provide realistic entities and non-PII
numbers. Synthetic sentences add the formats that the patterns miss, along with hard negatives. All
synthetic values are randomly generated.
"""

from __future__ import annotations

import ipaddress
import random
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract

from celldrift.llm.personal_features import PATTERNS, passes_luhn
from celldrift.llm.relations import bounded_sample
from celldrift.llm.spans import SPANS_SCHEMA, Span, find_pattern_spans
from celldrift.llm.texts import sanitized_text, with_text_fields

# Value templates by PII kind, with non-PII templates under None. Placeholders: D = digit,
# N = digit from 2 to 9, H = hex digit, C = Luhn check digit, O = octet (0 to 255), W = word,
# V = IPv6 address.
VALUE_TEMPLATES = {
    "email": (
        "W@W.W",
        "W.W@W.W",
        "W.DD@WD.W.W",
        "W_WDD@W-W.W",
        "W at W dot W",
        "W.W at W dot W",
        "W dot W at W dot W",
        "W [at] W [dot] W",
        "W.W [at] W [dot] W",
        "W(at)W(dot)W",
        "W @ W.W",
    ),
    "ip": ("O.O.O.O", "V"),
    "card": (
        "4DDDDDDDDDDDDDDC",
        "5DDD DDDD DDDD DDDC",
        "4DDD-DDDD-DDDD-DDDC",
        "5DDD.DDDD.DDDD.DDDC",
        "37DD DDDDDD DDDDC",
    ),
    "phone": (
        "+1 (NDD) NDD-DDDD",
        "+ND DD DDDD DDDD",
        "+1-NDD-NDD-DDDD",
        "(NDD) NDD-DDDD",
        "NDD-NDD-DDDD",
        "NDD.NDD.DDDD",
        "1-NDD-NDD-DDDD",
        "0ND DDDD DDDD",
        "0N DD DD DD DD",
        "00ND DD DDDDDDD",
    ),
    None: (
        "20DD-0D-1D",
        "1D/0D/19DD",
        "1D.0D.20DD 1D:3D",
        "1D:2D:4D",
        "D.DD.D",
        "DD.D.NDDD.DDD",
        "$N,DDD.DD",
        "N DDD DDD",
        "19DD-20DD",
        "DD%",
        "O",
        "O O O O O",
        "19DD 19DD 20DD 20DD",
        "NDD-DDD",
        "NDDDDDDDDD",
        "DDDDDDDDDDDDDDDD",
        "DDDD DDDD DDDD DDDD",
        "978-D-DD-DDDDDD-D",
        "DD.DDDD, -DD.DDDD",
        "HHHHHHHH-HHHH-HHHH",
        "HHHHHHHHHHHHHHHHHHHHHHHH",
        "HH:HH:HH:HH:HH:HH",
        "@W",
        "N @ D.DD",
        "W dot W",
        "at W W dot",
        "WD::W",
    ),
}
# Keywords that commonly precede a value of each kind.
CONTEXT_KEYWORDS = {
    "email": ("email", "mail to", "contact", "from:"),
    "ip": ("ip", "host", "address", "client"),
    "card": ("card", "visa", "paid with", "card number:"),
    "phone": ("call", "phone", "tel.", "fax:", "mobile"),
    None: ("version", "order", "on", "isbn", "total", "id:", "page"),
}

_DIGIT_ALPHABETS = {"D": string.digits, "N": "23456789", "H": "0123456789abcdef"}


def _random_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))


def _random_value(template: str, rng: random.Random) -> str:
    value = ""
    for symbol in template:
        match symbol:
            case "D" | "N" | "H":
                value += rng.choice(_DIGIT_ALPHABETS[symbol])
            case "C":
                digits = "".join(filter(str.isdigit, value))
                value += next(
                    digit for digit in string.digits if passes_luhn(digits + digit)
                )
            case "O":
                value += str(rng.randrange(256))
            case "W":
                value += _random_word(rng)
            case "V":
                prefix_bits = rng.choice((32, 48, 112, 112))
                address = rng.getrandbits(prefix_bits) << (
                    128 - prefix_bits
                ) | rng.getrandbits(16)
                value += str(ipaddress.IPv6Address(address))
            case _:
                value += symbol
    return value


def made_up_sentence(seed: str) -> tuple[str, list[Span]]:
    """Generate a sentence of random words and two values, and return it with its PII spans."""
    rng = random.Random(seed)
    text, spans = "", []
    for kind in rng.choices(list(VALUE_TEMPLATES), weights=(3, 1.5, 1.5, 3, 6), k=2):
        text += "".join(
            f"{_random_word(rng)} " for _ in range(rng.randint(bool(text), 3))
        )
        if rng.random() < 0.3:
            text += f"{rng.choice(CONTEXT_KEYWORDS[kind])} "
        opening, closing = (
            rng.choice(("()", "<>", '""')) if rng.random() < 0.15 else ("", "")
        )
        value = _random_value(rng.choice(VALUE_TEMPLATES[kind]), rng)
        start = len(text + opening)
        text += f"{opening}{value}{closing}{rng.choice(('', '', '.', ',', '!'))} "
        if kind:
            spans.append(Span(kind, start, start + len(value)))
    return text + _random_word(rng) * rng.randint(0, 1), spans


def generate_synthetic_examples(spark: SparkSession, num_sentences: int) -> DataFrame:
    """Generate ``num_sentences`` deterministic synthetic rows of ``text`` and ``spans``."""
    seeds = spark.range(num_sentences, numPartitions=1).select(
        col("id").cast("string").alias("text")
    )
    generated = with_text_fields(
        seeds, f"sentence string, {SPANS_SCHEMA}", made_up_sentence
    )
    return generated.select(col("sentence").alias("text"), "spans")


def pattern_labelled_examples(docs: DataFrame, sample_docs: int) -> DataFrame:
    """Return ``text`` and ``spans`` for excerpts around each sampled doc's first digit or @."""
    excerpt_pattern = r"(?<!\S)(?:\S{1,40} ){0,3}[^\s0-9@]{0,40}[0-9@].{0,80}(?!\S)"
    excerpt = regexp_extract(sanitized_text(), excerpt_pattern, 0).alias("text")
    excerpts = bounded_sample(docs.select("doc_id", excerpt), "doc_id", sample_docs)
    distinct = excerpts.select("text").filter("text != ''").distinct()
    return with_text_fields(
        distinct, SPANS_SCHEMA, lambda text: (find_pattern_spans(text, PATTERNS),)
    )
