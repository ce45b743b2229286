"""Language identification: known words first, character n-grams for the rest.

The model holds the log frequency of common words and of character n-grams in
each language. A word that it knows counts with its word frequencies. Any other
word backs off: from each of its characters on, the longest n-gram known counts,
and the mean over the word stands for the word.

Defined cases: `und` with score 0 for a null text, a text without any letter and
a model without languages; ties go to the first language in alphabetical order.
All columns of the documents are kept; repeated rows are scored alike.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carbonlens.llm.common import documents, small_batches

UNKNOWN = "und"
LONGEST_GRAM = 4
# The model is fitted on about so many labelled documents of each language, chosen by the hash of their texts.
SAMPLED_PER_LANGUAGE = 3000
WORDS_PER_LANGUAGE = 20_000
GRAMS_PER_LANGUAGE = 20_000
_LETTERS = re.compile(r"[^\W\d_]+")
_REMEMBERED = 300_000


@dataclass
class LanguageModel:
    """Log frequencies in each language, one row of `table` for each word and n-gram; row 0 is for the unknown.

    ` ` marks a word's start and end in an n-gram.
    """

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    table: np.ndarray

    def rows(self, word: str) -> list[int]:
        """The rows whose mean stands for a word: its own, or those of the longest n-grams from each character on."""
        if (known := self.words.get(word)) is not None:
            return [known]
        text, grams, found = f" {word} ", self.grams, []
        for i in range(len(text) - 1):
            for n in range(LONGEST_GRAM, 0, -1):
                if (gram := grams.get(text[i : i + n])) is not None:
                    found.append(gram)
                    break
        return found or [0]


def _log_frequencies(counts: dict[str, Counter], languages: list[str], most: int) -> tuple[list[str], np.ndarray]:
    """The `most` common keys of each language, and their smoothed log frequency in all languages."""
    keys = sorted({k for c in counts.values() for k, _ in sorted(c.items(), key=lambda x: (-x[1], x[0]))[:most]})
    total = [sum(counts[x].values()) + 0.5 * len(keys) for x in languages]
    return keys, np.log([[(counts[x][k] + 0.5) / t for x, t in zip(languages, total)] for k in keys])


def fit(labelled: DataFrame, per_language: int = SAMPLED_PER_LANGUAGE) -> LanguageModel:
    """Learn from the columns `text` and `lang` on a bounded sample of each language; rows without either are left out."""
    rows = labelled.select("text", "lang").where("text is not null and lang is not null")
    # The share of each language that gives about `per_language` documents; equal texts are in or out together.
    shares = rows.groupBy("lang").agg((F.lit(per_language) / F.count("*")).alias("share"))
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003
    sample = rows.join(F.broadcast(shares), "lang").where(place < F.col("share"))
    words = sample.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1))).alias("word"))
    counts = words.groupBy("lang", "word").count()
    best = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    top = counts.withColumn("r", best).where(F.col("r") <= WORDS_PER_LANGUAGE).collect()
    by_word: dict[str, Counter] = defaultdict(Counter)
    by_gram: dict[str, Counter] = defaultdict(Counter)
    for r in top:
        by_word[r["lang"]][r["word"]] = r["count"]
        text, weight = f" {r['word'][:40]} ", math.log1p(r["count"])
        for n in range(1, LONGEST_GRAM + 1):
            for i in range(len(text) - n + 1):
                by_gram[r["lang"]][text[i : i + n]] += weight
    languages = sorted(by_word)
    if not languages:
        return LanguageModel([], {}, {}, np.zeros((1, 0)))
    words, word_table = _log_frequencies(by_word, languages, WORDS_PER_LANGUAGE)
    grams, gram_table = _log_frequencies(by_gram, languages, GRAMS_PER_LANGUAGE)
    table = np.concatenate([np.full((1, len(languages)), -12.0), word_table, gram_table])
    number = lambda keys, first: {k: first + i for i, k in enumerate(keys)}
    return LanguageModel(languages, number(words, 1), number(grams, 1 + len(words)), table)


class _Scorer:
    """Scores texts with a model, remembering the evidence of each space-separated token."""

    def __init__(self, model: LanguageModel) -> None:
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.rows: dict[str, int] = {}
        self.evidence = np.zeros((1024, len(self.model.languages)))
        self.used = 1  # row 0: tokens without a letter

    def _learn(self, tokens: set[str]) -> None:
        """Add the evidence of new tokens: for each of their words the mean of its rows."""
        flat, weights, starts = [], [], []
        for token in tokens:
            words = [token] if token.isalpha() else [w for w in _LETTERS.findall(token) if any(map(str.isalpha, w))]  # `½` is no letter
            if not words:
                self.rows[token] = 0
                continue
            self.rows[token] = self.used + len(starts)
            starts.append(len(flat))
            for word in words:
                rows = self.model.rows(word)
                flat += rows
                weights += [1 / len(rows)] * len(rows)
        if starts:
            while self.used + len(starts) > len(self.evidence):
                self.evidence = np.concatenate([self.evidence, np.zeros_like(self.evidence)])
            found = self.model.table[flat] * np.array(weights)[:, None]
            self.evidence[self.used : self.used + len(starts)] = np.add.reduceat(found, starts)
            self.used += len(starts)

    def predict(self, text: str | None) -> tuple[str, float]:
        tokens = (text or "").lower().split()
        if not self.model.languages:
            return UNKNOWN, 0.0
        if len(self.rows) > _REMEMBERED:
            self.forget()
        self._learn(set(tokens).difference(self.rows))
        at = np.fromiter(map(self.rows.__getitem__, tokens), np.int64, len(tokens))
        if not at.any():
            return UNKNOWN, 0.0
        total = self.evidence[at].sum(0)
        best = int(total.argmax())
        return self.model.languages[best], float(1 / np.exp(total - total[best]).sum())


def language(text: Column, model: LanguageModel, spark: SparkSession) -> Column:
    """A struct (lang_pred, score) for a text column. The model's size is bounded by the number of languages."""
    small_batches(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = _Scorer(shared.value)
        for batch in texts:
            yield pd.DataFrame([scorer.predict(t) for t in batch], columns=["lang_pred", "score"])

    return predict.asNondeterministic()(text)  # else a filter on the result scores each text twice


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict all documents; a fifth of them, chosen by id, is held out from learning."""
    docs = documents(spark, sf_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit(docs.where(~held_out))
    out = docs.select("doc_id", held_out.alias("held_out"), language(F.col("text"), model, spark).alias("p"))
    return out.select("doc_id", "held_out", "p.lang_pred", "p.score")
