"""Personal data: fixed patterns, and a semi-Markov random field for what they miss.

Fixed patterns find e-mail and IP addresses, card and phone numbers. Stretches
with digits or an @ that no pattern covers go to a semi-Markov conditional
random field. It scores whole segments by the shape of the whole span, and
dynamic programming over segments of bounded length chooses boundaries and
types together. It learns from spans that the patterns found, also in the looser
ways in which people write them, against the other numbers of the corpus.

Defined cases: a null or empty text has no personal data; a sample without any
span gives a model that adds none; repeated rows give equal results; other
columns are ignored.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate, groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonlens.llm.common import documents

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # start, place of the kind in KINDS, end

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A search starts at the first of several digits only, and a stretch at the start of a word, so that long runs are read once.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Words with a digit or an @, one space apart: nothing outside them can be part of a segment.
_STRETCH = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*(?:\x20[^\s0-9@]*+[0-9@]\S*)*")
_PARTS = re.compile(r"[0-9]+|[^\W\d_]+|\s|.", re.DOTALL)
LONGEST_SEGMENT = 14
# The random field is fitted on so many documents with digits, chosen by the hash of their ids, and on pieces of bounded length.
LONGEST_EXAMPLE = 400
SAMPLED_DOCUMENTS = 1500
SAMPLED_STRETCHES = 600


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others, as on payment cards."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of the address pattern, looked for around each @ only."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and (c := text[start - 1]).isascii() and (c.isalnum() or c in "._%+-"):
            start -= 1
        found = _LOCAL.match(text, start) if start < at else None
        if found:
            done = found.end()
            yield start, done
        at = text.find("@", max(done, at + 1))


def base_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, leftmost and not overlapping within a kind."""
    found = [(a, 0, b) for a, b in _emails(text)]
    if re.search("[0-9]", text):
        found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(x.lstrip("0")) <= 3 and int(x) <= 255 for x in m.group().split("."))]
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 14 and 14 <= len(number := _digits(m.group())) <= 19 and luhn(number):
                found.append((m.start(), 2, m.end()))
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m.group())) <= 15]
    return sorted(found)


def _features(span: str) -> tuple[str, ...]:
    """What a whole segment looks like."""
    shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]+", lambda m: str(min(9, len(m.group()))), span))
    number = _digits(span)
    groups = re.findall(r"[0-9]+", span)
    return (
        f"shape {shape[:24]}",
        f"digits {min(20, len(number))}",
        f"groups {min(6, len(groups))}",
        f"marks {''.join(sorted(set(re.sub('[0-9a-zA-Z]', '', span))))[:8]}",
        f"letters {any(c.isalpha() for c in span)}",
        f"check {len(number) >= 14 and luhn(number)}",
        "segment",
    )


def _bounds(text: str) -> list[int]:
    """Boundaries of the parts of a stretch."""
    return [0, *(m.end() for m in _PARTS.finditer(text))]


def _may_be_entity(span: str) -> bool:
    return (span[0].isalnum() or span[0] in "+(@") and span[-1].isalnum() and ("@" in span or sum(c.isdigit() for c in span) >= 4)


def _segments(text: str) -> tuple[list[int], list[tuple[int, int]]]:
    """Boundaries of the parts of a stretch, and the segments (first and last boundary) that may be entities."""
    bounds = _bounds(text)
    ends = lambda i: range(i + 1, min(len(bounds), i + 1 + LONGEST_SEGMENT))
    return bounds, [(i, j) for i in range(len(bounds) - 1) for j in ends(i) if _may_be_entity(text[bounds[i] : bounds[j]])]


def _barred(span: str) -> np.ndarray:
    """Card numbers must pass their check digit, so no other number can be taken for one."""
    return np.array([0.0, 0.0, 0.0 if luhn(_digits(span)) else -math.inf, 0.0])


class RandomField:
    """A semi-Markov conditional random field: a weight for each feature and kind; all else scores 0."""

    def __init__(self) -> None:
        self.weights: dict[str, np.ndarray] = {}

    def scores(self, features: tuple[str, ...]) -> np.ndarray:
        zero = np.zeros(len(KINDS))
        return sum((self.weights.get(f, zero) for f in features), zero)

    def fit(self, examples: list[tuple[str, list[Span]]], rounds: int = 12, rate: float = 0.3, decay: float = 1e-3) -> RandomField:
        """Gradient ascent on the log-likelihood of each example's segmentation."""
        prepared = []
        for text, spans in examples:
            bounds, segments = _segments(text)
            right = {(bounds.index(a), bounds.index(b)): k for a, k, b in spans if a in bounds and b in bounds}
            prepared.append((len(bounds), segments, [_features(text[bounds[i] : bounds[j]]) for i, j in segments], right))
        for _ in range(rounds):
            for n, segments, features, right in prepared:
                scores = [self.scores(f) for f in features]
                for (i, j), f, chance in zip(segments, features, self._chances(n, segments, scores)):
                    step = -rate * chance
                    if (i, j) in right:
                        step[right[i, j]] += rate
                    if np.abs(step).max() > 1e-4:
                        for name in f:
                            self.weights[name] = self.weights.get(name, 0) * (1 - decay) + step
        return self

    @staticmethod
    def _chances(n: int, segments: list[tuple[int, int]], scores: list[np.ndarray]) -> list[np.ndarray]:
        """The chance of each segment and kind, summed over all segmentations."""
        total = [float(np.logaddexp.reduce(s)) for s in scores]
        add = lambda a, b: max(a, b) + math.log1p(math.exp(-abs(a - b)))
        before, after = [0.0] * n, [0.0] * n
        ending = {j: list(g) for j, g in groupby(sorted(range(len(segments)), key=lambda s: segments[s][1]), key=lambda s: segments[s][1])}
        for j in range(1, n):
            before[j] = before[j - 1]
            for s in ending.get(j, ()):
                before[j] = add(before[j], before[segments[s][0]] + total[s])
        starting = {i: list(g) for i, g in groupby(range(len(segments)), key=lambda s: segments[s][0])}
        for i in range(n - 2, -1, -1):
            after[i] = after[i + 1]
            for s in starting.get(i, ()):
                after[i] = add(after[i], total[s] + after[segments[s][1]])
        return [np.exp(before[i] + score + after[j] - before[-1]) for (i, j), score in zip(segments, scores)]

    def decode(self, text: str) -> list[Span]:
        """The best segmentation of a stretch, in time and memory that grow with its length only."""
        bounds = _bounds(text)
        best: list[tuple[float, tuple[int, int] | None]] = [(0.0, None)] * len(bounds)
        for j in range(1, len(bounds)):
            best[j] = (best[j - 1][0], None)
            if not text[bounds[j] - 1].isalnum():
                continue
            for i in range(max(0, j - LONGEST_SEGMENT), j):
                span = text[bounds[i] : bounds[j]]
                if _may_be_entity(span):
                    scores = self.scores(_features(span)) + _barred(span)
                    kind = int(scores.argmax())
                    if (value := best[i][0] + float(scores[kind])) > best[j][0]:
                        best[j] = (value, (i, kind))
        found, j = [], len(bounds) - 1
        while j > 0:
            if best[j][1] is None:
                j -= 1
            else:
                i, kind = best[j][1]
                found.append((bounds[i], kind, bounds[j]))
                j = i
        return found[::-1]


def _examples(text: str) -> Iterator[str]:
    """Parts of a text with digits or an @ to learn from; very long ones are cut at spaces or, without any, at their length."""
    for m in _STRETCH.finditer(text):
        start = m.start()
        while start < m.end():
            end = m.end()
            if end - start > LONGEST_EXAMPLE:
                cut = text.rfind(" ", start + LONGEST_EXAMPLE // 2, start + LONGEST_EXAMPLE)
                end = cut + 1 if cut > 0 else start + LONGEST_EXAMPLE
            yield text[start:end]
            start = end


def _looser(text: str, spans: list[Span]) -> Iterator[tuple[str, list[Span]]]:
    """A phone number also as it is written within its country, without the prefix."""
    for a, kind, b in spans:
        if KINDS[kind] == "phone" and (m := re.match(r"\+[0-9]{1,3}\x20", text[a:b])):
            yield text[a + m.end() : b], [(0, kind, b - a - m.end())]


def fit(docs: DataFrame, documents_sampled: int = SAMPLED_DOCUMENTS) -> RandomField:
    """Learn from a bounded sample of documents that hold digits or an @."""
    # Stretches are cut out in Spark: only they, not the texts, come to the driver.
    with_digits = docs.where(F.col("text").rlike("[0-9@]")).select("doc_id", "text")
    ids = with_digits.select(F.xxhash64("doc_id").alias("h")).orderBy("h").limit(documents_sampled).agg(F.max("h")).scalar()

    @F.pandas_udf("array<string>")
    def cut(texts: pd.Series) -> pd.Series:
        return pd.Series([list(_examples(t))[:20] for t in texts])

    found = with_digits.where(F.xxhash64("doc_id") <= ids).select(F.explode(cut("text")).alias("s")).distinct()
    rows = [r["s"] for r in found.orderBy(F.xxhash64("s")).limit(SAMPLED_STRETCHES).collect()]
    examples = []
    for text in rows:
        spans = base_spans(text)
        examples += [(text, spans), *_looser(text, spans)]
    return RandomField().fit(examples)


def spans(text: str | None, field: RandomField) -> tuple[list[Span], list[Span]]:
    """The base spans of a text, and all spans."""
    text = text or ""
    base = base_spans(text)
    starts, reached = [a for a, _, _ in base], list(accumulate((b for _, _, b in base), max))
    more = []
    for m in _STRETCH.finditer(text):
        inside = base[bisect_right(reached, m.start()) : bisect_left(starts, m.end())]
        if sum(b - a for a, _, b in inside) < len(m.group()) - 2:
            for a, kind, b in field.decode(m.group()):
                a, b = m.start() + a, m.start() + b
                # Of the base spans that start before b, none may reach beyond a.
                before = bisect_left(starts, b)
                if not before or reached[before - 1] <= a:
                    more.append((a, kind, b))
    return base, sorted(base + more)


def written(found: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in found)


def find_personal_data(docs: DataFrame, field: RandomField) -> DataFrame:
    """One row per document: doc_id, counts by kind, digest of the base spans, and all spans."""
    names = [f"n_{k}" for k in KINDS]

    @F.pandas_udf(", ".join(f"{n} long" for n in names) + ", base_sha256 string, spans string")
    def scan(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            rows = []
            for text in batch:
                base, every = spans(text, field)
                counts = [sum(k == kind for _, k, _ in base) for kind in range(len(KINDS))]
                rows.append((*counts, hashlib.sha256(written(base).encode()).hexdigest(), written(every)))
            yield pd.DataFrame(rows, columns=[*names, "base_sha256", "spans"])

    return docs.select("doc_id", scan(F.col("text")).alias("found")).select("doc_id", "found.*")


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in all documents."""
    docs = documents(spark, sf_dir)
    return find_personal_data(docs, fit(docs))
