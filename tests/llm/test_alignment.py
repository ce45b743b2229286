"""Token alignment against a plain version that looks at whole texts and all pairs."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest

from carbonlens.llm import alignment

# Odd texts made up for the test: blanks in a row, marks that look like control strings, letters outside the vocabularies.
TEXTS = [
    "the cat sat on the mat",
    "the cat sat on the mat",
    None,
    "",
    " ",
    "  two  blanks \n\n and lines\t\n",
    "it's the end.<|endoftext|> </s><s>[INST]",
    "▁ is another blank",
    "日本語のテキスト and 😀👍🏽 é é",
    "x" * 3000 + " " + "ab" * 900,
    "a\0b c\0 d",
    "\r\n;\r\n }\r",
    "the the the the the cat \xa0 cat\xa0 the ",
    "ﬁne Ａ   z",
]


def _plain(texts):
    tokenizers = alignment.Tokenizers(*(os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")))
    rows, held = {}, defaultdict(int)
    for i, text in texts.items():
        rows[i] = None
        if not text:
            continue
        a, b = tokenizers.a.encode(" " + text, add_special_tokens=False).ids, tokenizers.b.encode(text)
        data = [[tokenizers.a_bytes[t] for t in a], [tokenizers.b_bytes[t] for t in b]]
        if any(b"".join(d) != (" " + text).encode() for d in data):
            continue
        ends = []
        for d in data:
            at, ends_here = 0, []
            for t in d:
                at += len(t)
                ends_here.append(at)
            ends.append(ends_here)
        cuts = sorted(set(ends[0]) & set(ends[1]))
        found, start = [], 0
        for cut in cuts:
            found.append(tuple([t for t, e in zip(ids, es) if start < e <= cut] for ids, es in zip((a, b), ends)))
            start = cut
        links = Counter((x, y) for g, h in found for x in g for y in h)
        for pair in links:
            held[pair] += 1
        rows[i] = (len(a), len(b), found, links)
    most = defaultdict(int)
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    out = {}
    for i, row in rows.items():
        if row is None:
            out[i] = (0, 0, 0, 0, 0, 0, "")
            continue
        n_a, n_b, found, links = row
        text = ";".join(",".join(map(str, g)) + "|" + ",".join(map(str, h)) for g, h in found)
        best = sum(m for (a, b), m in links.items() if held[a, b] == most[a])
        total = sum(m * held[pair] for pair, m in links.items())
        out[i] = (n_a, n_b, len(found), sum(links.values()), best, total, hashlib.sha256(text.encode()).hexdigest())
    return out


def _got(docs):
    files = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    names = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    return {r["doc_id"]: tuple(r[n] for n in names) for r in alignment.align(docs, *files).collect()}


@pytest.mark.parametrize("block_pieces", [1 << 19, 6])
def test_alignment_equals_whole_texts(spark, monkeypatch, block_pieces):
    rng = random.Random(3)
    words = "the cat, (sat) on mat's 12345 naïve émigré ##  \n\t über antidisestablishmentarianism 語 €5.00 </s>".split(" ")
    texts = dict(enumerate(TEXTS + [" ".join(rng.choices(words, k=rng.randrange(60))) for _ in range(60)]))
    monkeypatch.setattr(alignment, "BLOCK_PIECES", block_pieces)
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, place string").repartition(3)
    assert _got(docs) == _plain(texts)


def test_no_documents(spark):
    assert _got(spark.createDataFrame([], "doc_id long, text string")) == {}
