"""Exact and near copies against brute force, fingerprints, and components."""

import os
import random
import re

import pytest
from pyspark.sql import functions as F

from carbonlens.llm import exact_dedup, lexicon_hash, repeats
from carbonlens.llm.components import components
from carbonlens.session import shared_dir

TEXTS = ["a b", "ab", "a\tb\n", "x", None, "", " \x0b", "a\xa0b", "x"]


@pytest.mark.parametrize("bits", [6, 27])  # the small filters take three ranges
def test_exact_copies(spark, bits):
    rows = spark.createDataFrame([(i, t, "k") for i, t in enumerate(TEXTS)], "doc_id long, text string, digest string")
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in exact_dedup.copies(rows, most_bits=bits).collect()}
    groups = {}
    for i, t in enumerate(TEXTS):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append(i)
    for ids in groups.values():
        keep = min(ids, key=lambda i: (-len(TEXTS[i] or ""), i))
        assert all(got[i] == (keep, len(ids), i == keep) for i in ids)
    kept = exact_dedup.drop_copies(rows, most_bits=bits)
    assert kept.columns == rows.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, g in got.items() if g[2]}
    assert exact_dedup.copies(rows.limit(0)).count() == exact_dedup.drop_copies(rows.limit(0)).count() == 0


def test_one_row_of_each_group_is_kept(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, "a"), (None, "b"), (None, "b"), (3, "c")], "doc_id long, text string")
    kept = [r["doc_id"] for r in exact_dedup.copies(rows).where("kept").collect()]
    assert sorted(kept, key=str) == [1, 3, None]
    assert sorted((r["doc_id"] for r in exact_dedup.drop_copies(rows).collect()), key=str) == [1, 3, None]


@pytest.mark.parametrize("bits", [27, 15])
def test_few_unique_rows_are_suspected_at_any_size(spark, bits):
    rows = spark.range(4000).select(F.sha2(F.greatest("id", F.lit(20)).cast("string"), 256).alias("digest"))
    tested = repeats.mark_repeats(rows, bits)
    assert tested.count() == 4000
    suspects = tested.where("suspect")
    assert suspects.where(F.col("digest") == F.sha2(F.lit("20"), 256)).count() == 21
    assert suspects.count() < 21 + 200


def _groups(texts, width, percent):
    sets = {}
    for i, t in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        sets[i] = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    part = {i: i for i in texts}
    for i in texts:
        for j in texts:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = part[i], part[j]
                part = {k: min(a, b) if v in (a, b) else v for k, v in part.items()}
    return {i: (len(sets[i]), part[i]) for i in texts}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(20, 50)] + [(5, x) for x in (9, 7, 3)] + [(60, 60)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(20, 51), 20), **dict.fromkeys((3, 5, 7, 9), 3)}


def test_fingerprints_tell_edited_from_other_texts(spark):
    r = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    texts = [" ".join(r.choices(words, k=r.choice([30, 300]))) for _ in range(60)] + [None, "", "?!"]
    rows = [(i, t, " ".join((t or "").split()[: len((t or "").split()) * 4 // 5]), texts[i - 1]) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "id int, text string, edited string, other string")
    lexicon = lexicon_hash.lexicon(docs, least_idf=0.5)
    for name in ("text", "edited", "other"):
        docs = lexicon_hash.add_fingerprint(docs, lexicon, name, f"{name}_print")
    like = lambda name: lexicon_hash.likeness(F.col("text_print"), F.col(f"{name}_print")).alias(name)
    out = docs.orderBy("id").select("text_print", like("text"), like("edited"), like("other")).collect()
    assert all(r["text"] == 1 for r in out)
    assert all(r["edited"] > 0.3 > r["other"] for r in out[1:60])
    assert [r["text_print"] for r in out[60:]] == ["", "", ""]
