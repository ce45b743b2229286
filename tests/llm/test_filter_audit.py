"""The filter audit against a plain version that applies the filters one after the other."""

import random
import re
from itertools import permutations

import pytest

from carbonlens.llm import filter_audit

COLUMNS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def _fails(rows):
    """The filters that each document fails."""
    out = []
    for doc_id, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": re.search(r"[#$%&*|]", text) is not None,
            "E": doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _ in rows),
        }
        out.append({f for f, failed in tests.items() if failed})
    return out


def _plain(rows, labels):
    fails, out = _fails(rows), {}
    good, toxic = ({i for i, *values in labels if values[k] == 1} for k in (0, 1))
    for part in {r[2] or "" for r in rows}:
        own = [(r[0], f) for r, f in zip(rows, fails) if (r[2] or "") == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone = [(i, x) for i, x in left if f in x]
                left = [(i, x) for i, x in left if f not in x]
                shapley[f] += len(gone)
                failing = [x for _, x in own if f in x]
                ids = [i for i, _ in gone]
                out[part, "".join(order), step] = [len(left), len(gone), len(failing) - len(gone), sum(x == {f} for x in failing), sum(i in good for i in ids), sum(i in toxic for i in ids)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return {k: tuple(v) for k, v in out.items()}


@pytest.mark.parametrize("bits", [27, 10])
def test_audit_equals_filters_in_turn(spark, bits):
    rng = random.Random(7)
    texts = [None, "", " ", "A", "é É", "a\xa0b"]
    for _ in range(60):
        words = [rng.choice(["word", "Other", "CAPS", "x|y", "été"]) + (str(k) if rng.random() < 0.8 else "") for k in range(rng.choice([3, 99, 100, 130]))]
        texts.append(rng.choice([" ", "\n"]).join(words[: rng.choice([2, 99, 100, 130])]))
    rows = [(i, rng.choice(texts), rng.choice(["en", "de", None, ""])) for i in range(150)] + [(None, "", "en")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 150, 2)]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang string, part string").repartition(3)
    got = filter_audit.audit(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), bits).collect()
    assert {(r["part"], r["filter_order"], r["step"]): tuple(r[c] for c in COLUMNS) for r in got} == _plain(rows, labels)
    assert len(got) == 3 * 600


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert filter_audit.audit(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
