"""Secret scans: known patterns, and a battery of randomness tests for the rest.

Fixed patterns find assigned credentials, access keys and hexadecimal keys. Any
other run of key characters is a candidate if an encoding can be inferred from its
characters. How much likelier the encoding gives it than a model of ordinary words
and identifiers bounds the chance that text looks so random; a short string thus
needs a clearer result. Three statistics must agree that it is random: the
chi-squared distance from a uniform alphabet, the number of runs above and below
the alphabet's middle, and the serial correlation. The Benjamini-Hochberg procedure
holds the expected share of false finds among all candidates of a document.

Defined cases: a null or empty text has no secrets; repeated rows give equal
results; other columns are ignored, or kept by `masked`.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonlens.llm.common import documents

KINDS = ("assign", "access", "hex", "random")
Span = tuple[int, int, int]  # start, place of the kind in KINDS, end

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
# A '=' belongs to a candidate only as padding at its end; before a value it ends the name.
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{14,}(?:={1,2}(?![A-Za-z0-9+/_=-]))?")
SHORTEST = 16

# Encodings from the smallest alphabet to the largest.
ALPHABETS = (
    "0123456789abcdef",
    "0123456789ABCDEF",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "0123456789abcdefghijklmnopqrstuvwxyz",
    "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
)
_PLACES = tuple({c: i for i, c in enumerate(a)} for a in ALPHABETS)
# Ordinary words and identifiers: how often each letter occurs (in thousandths), and how often
# a lower-case letter, a capital, a digit or a mark is followed by each of these.
_LETTERS = dict(zip("etaoinshrdlcumwfgypbvkjxqz", (120, 85, 80, 72, 70, 68, 62, 50, 60, 42, 42, 32, 32, 28, 20, 22, 22, 18, 24, 18, 12, 12, 5, 5, 4, 6)))
_FOLLOWS = ((0.90, 0.03, 0.03, 0.04), (0.35, 0.50, 0.07, 0.08), (0.08, 0.08, 0.70, 0.14), (0.40, 0.25, 0.30, 0.05))
FALSE_SHARE = 0.01


def base_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, leftmost and not overlapping within a kind."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def _below(z: float) -> float:
    """Chance of a standard normal value below z."""
    return 0.5 * math.erfc(-z / math.sqrt(2))


def _class(c: str) -> int:
    return 0 if c.islower() else 1 if c.isupper() else 2 if c.isdigit() else 3


def _within_class() -> dict[str, float]:
    total = sum(_LETTERS.values())
    letters = {x: math.log(n / total) for c, n in _LETTERS.items() for x in (c, c.upper())}
    return letters | dict.fromkeys("0123456789", -math.log(10)) | dict.fromkeys("+/-_", -math.log(2))


_WITHIN = _within_class()
# Log chance of each character after each other one in ordinary text.
_AFTER = {a + b: math.log(_FOLLOWS[_class(a)][_class(b)]) + _WITHIN[b] for a in _WITHIN for b in _WITHIN}


def encoding(token: str) -> dict[str, int] | None:
    """The smallest alphabet that holds `token`, as places of its characters; None for what is no key, such as a word."""
    body = token.rstrip("=")
    if len({_class(c) for c in body} - {3}) < 2:
        return None
    return next((p for p in _PLACES if all(c in p for c in body)), None)


def text_chance(token: str, place: dict[str, int]) -> float:
    """At most how likely ordinary text is to look as random as `token` in its encoding."""
    body = token.rstrip("=")
    values, n, k = [place[c] for c in body], len(body), len(place)
    # By Markov's inequality text reaches a likelihood ratio of x with a chance of 1 / x at most.
    text = _WITHIN[body[0]] - math.log(4) + sum(_AFTER[body[i : i + 2]] for i in range(n - 1))
    counts = Counter(values).values()
    chi = sum(c * c for c in counts) * k / n - n
    uniform = _below((k - 1 - chi) / math.sqrt(2 * (k - 1)))
    high = [v >= k / 2 for v in values]
    ones = sum(high)
    expected = 1 + 2 * ones * (n - ones) / n
    spread = math.sqrt(max(1e-9, (expected - 1) * (expected - 2) / (n - 1)))
    runs = 2 * _below(-abs(1 + sum(a != b for a, b in zip(high, high[1:])) - expected) / spread) if 0 < ones < n else 0.0
    mean = sum(values) / n
    variance = sum((v - mean) ** 2 for v in values)
    serial = sum((a - mean) * (b - mean) for a, b in zip(values, values[1:])) / variance if variance else 1.0
    correlation = 2 * _below(-abs(serial) * math.sqrt(n))
    # A random key passes all three; the less likely a result is for one, the more it counts as text.
    chance = text + n * math.log(k) - sum(math.log(max(1e-300, min(1.0, 20 * p))) for p in (uniform, runs, correlation))
    return math.exp(min(0.0, chance))


def random_spans(text: str, taken: list[Span], false_share: float = FALSE_SHARE) -> list[Span]:
    """Runs of key characters outside `taken` that pass the tests, by Benjamini-Hochberg among those with an encoding."""
    tested = []
    starts, reached = [a for a, _, _ in taken], list(accumulate((b for _, _, b in taken), max))
    for m in _CANDIDATE.finditer(text):
        before = bisect_left(starts, m.end())  # of these spans, none may reach into the candidate
        if m.end() - m.start() >= SHORTEST and (not before or reached[before - 1] <= m.start()):
            if place := encoding(m.group()):
                tested.append((text_chance(m.group(), place), m.start(), m.end()))
    tested.sort()
    kept = max((i for i, (p, _, _) in enumerate(tested, 1) if p <= false_share * i / len(tested)), default=0)
    return [(a, 3, b) for _, a, b in tested[:kept]]


def spans(text: str | None) -> tuple[list[Span], list[Span]]:
    """The base spans of a text, and all spans."""
    base = base_spans(text or "")
    return base, sorted(base + random_spans(text or "", base))


def written(found: list[Span], kinds: tuple[str, ...] = KINDS) -> str:
    return ",".join(f"{kinds[k]}:{a}:{b}" for a, k, b in found)


def masked(text: Column, mask: str = "[SECRET]") -> Column:
    """The text with every secret replaced by `mask`; null stays null."""

    def mask_text(t: str | None) -> str | None:
        found = spans(t)[1]
        if not found:
            return t
        out, at = [], 0
        for a, _, b in found:
            if a >= at:
                out += [t[at:a], mask]
            at = max(at, b)
        return "".join(out) + t[at:]

    return F.pandas_udf(_each(mask_text, lambda rows: pd.Series(rows, dtype=object)), "string")(text)


def _each(one: Callable, gather: Callable) -> Callable:
    def batches(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield gather([one(t) for t in batch])

    return batches


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, counts by kind, digest of the base spans, and all spans."""

    @F.pandas_udf("n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
    def scan(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            rows = []
            for text in batch:
                base, every = spans(text)
                counts = [sum(k == kind for _, k, _ in base) for kind in range(3)]
                rows.append((*counts, hashlib.sha256(written(base).encode()).hexdigest(), written(every)))
            yield pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return docs.select("doc_id", scan(F.col("text")).alias("found")).select("doc_id", "found.*")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in all documents."""
    return find_secrets(documents(spark, sf_dir))
