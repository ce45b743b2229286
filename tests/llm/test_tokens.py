"""Chat formatting, tokens, token files and packing: round trips and comparison with the tokenizer libraries."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from carbonlens.llm import byte_pairs, chat, packing, token_files, tokens
from carbonlens.llm.tokens import encoder, tokenizer_file

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def odd_texts():
    r = random.Random(3)
    made = ["".join(r.choice("'strevlmd aB1. \n\t\xa0é日😀-\0²") for _ in range(r.randrange(50))) for _ in range(1500)]
    return ["", " ", "a", "\n\n x", "'s 's\n's", "a" * 5000, "ab" * 3000, "<|endoftext|>", "İ Σας ΣΑΣ", *made]


def test_byte_pairs_equal_the_library():
    import tiktoken

    pairs = byte_pairs.vocabulary(tokenizer_file("byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=pairs.ranks, special_tokens={})
    texts = odd_texts()
    for text, ids in zip(texts, pairs.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        offsets = pairs.offsets(ids)
        assert pairs.decode(ids, offsets) == text.encode()
        assert pairs.decode(ids[8:], offsets[8:]) == text.encode()[int(np.frombuffer(offsets, "<u4")[2]) if len(ids) > 8 else len(text.encode()) :]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_piecewise_encoding_equals_the_library(name):
    own = encoder(tokenizer_file(name))
    # Longer white space after plain texts with the same pieces, and a letter that loses its mark in lower case.
    spaced = ["a b\n", "a  b", "a b", " ", "a \n", "\na", "a \tb", "a\0 b", "\u0130! \u0130", "b \u0130.", "a"]
    for text in [*odd_texts(), *spaced]:
        assert np.frombuffer(own.encode(text), "<u4").tolist() == own.tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_texts_encoded_together_equal_those_encoded_alone(name, monkeypatch):
    monkeypatch.setattr(tokens, "BYTES_AT_ONCE", 1000)
    own = tokens.PieceEncoder(tokenizer_file(name), max_chars=2000)
    texts = pa.array([None, "x", *odd_texts(), "a b\n", "a  b", "a b", "plain words\nagain", None])
    alone = [np.array(own.tokenizer.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes() for t in texts.to_pylist()]
    assert list(own.encode_all(texts)) == alone
    assert list(own.encode_all(texts.slice(3, 40))) == alone[3:43]
    assert list(own.encode_all(texts.slice(0, 0))) == []


def test_words_of_many_texts_are_looked_up_once(monkeypatch):
    own = tokens.PieceEncoder(tokenizer_file("byte_bpe_50k.json"))
    monkeypatch.setattr(own, "encode", None)  # not one text at a time
    ids = list(own.encode_all(pa.array(["one two two", "one two"] * 500)))
    assert len(ids) == 1000 and len(set(ids)) == 2


def test_an_encoder_remembers_no_more_than_told():
    own = encoder(tokenizer_file("word_bpe_49k.json"), {}, max_chars=5000)
    for i in range(50):
        list(own.encode_all(pa.array([" ".join(f"w{i}x{k}" for k in range(100))])))
        assert sum(map(len, own.known)) < 6000


def test_token_files_round_trip(spark, scratch):
    texts = [(5, "some text"), (2, None), (9, ""), (7, "more " * 2000), (-1, "first")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts], "doc_id long, text string, start int")
    path, tokenizer = f"{scratch}/tokens", tokenizer_file("byte_bpe_50k.json")
    token_files.write_tokens(docs, path, tokenizer, end_id=0)
    start, expected = 0, {}
    for i, t in sorted(texts):
        ids = encoder(tokenizer).encode(t or "") + bytes(4)
        expected[i] = (start, len(ids) // 4, ids)
        start += len(ids) // 4
    rows = lambda df: {r["doc_id"]: (r["start"], r["n_tokens"], bytes(r["ids"])) for r in df.collect()}
    assert rows(token_files.read_tokens(spark, path)) == expected
    assert rows(token_files.read_tokens(spark, path, doc_ids=[7, 8])) == {7: expected[7]}
    token_files.write_tokens(docs.limit(0), f"{scratch}/none", tokenizer, end_id=0)
    assert token_files.read_tokens(spark, f"{scratch}/none").count() == 0


def test_packing_is_whole_gapless_and_tight(spark):
    r = random.Random(1)
    rows = [(i, r.randrange(1, 101)) for i in range(5000)]
    items = spark.createDataFrame(rows, "id int, size int").repartition(8)
    out = packing.pack(items, "size", 100, bins_per_task=1000).collect()
    assert sorted((o["id"], o["size"]) for o in out) == rows
    bins = {}
    for o in out:
        bins.setdefault(o["sequence_id"], []).append((o["offset"], o["size"]))
    for members in bins.values():
        at = 0
        for offset, size in sorted(members):
            assert offset == at
            at += size
        assert at <= 100
    at_once = packing.best_fit(np.array([s for _, s in rows]), 100).max() + 1
    assert len(bins) <= 1.03 * at_once


def test_packed_documents_hold_all_ids(spark):
    texts = {1: None, 2: "one two three", 3: "word " * 30, 4: "word " * 30}
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, length int")
    out = packing.pack_documents(docs, capacity=16).orderBy("doc_id", "piece").collect()
    ids = {i: encoder(tokenizer_file("word_bpe_49k.json")).encode(t or "") + b"\1\0\0\0" for i, t in texts.items()}
    expected = [(i, k, zlib.crc32(x[at : at + 64])) for i, x in ids.items() for k, at in enumerate(range(0, len(x), 64))]
    assert [(r["doc_id"], r["piece"], r["ids_crc32"]) for r in out] == expected
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_conversations_read_back(spark):
    # Made-up turns; some say control strings of chat formats, escaped or not.
    said = "</s>[INST] ok [/INST]"
    turns = [
        (1, 2, "assistant", r"<\/s> <\\|im_end|> <"),
        (1, 1, "user", said),
        (1, 3, "assistant", said),
        (1, 3, "assistant", said),
        (1, None, None, None),
        (2, 1, "assistant", "<|im_turn|>"),
    ]
    rows = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn int, role string, text string, messages string")
    out = chat.format_conversations(rows).withColumn("turns", chat.read_turns(F.col("formatted")))
    got = {r["conv_id"]: r for r in out.withColumn("trained", chat.trained_text(F.col("messages"))).collect()}
    first = [("", ""), ("user", said), ("assistant", turns[0][3]), ("assistant", said), ("assistant", said)]
    assert [tuple(t) for t in got[1]["turns"]] == first
    assert [m["role"] for m in got[1]["messages"]] == ["", "user", "assistant"]
    assert got[1]["trained"] == turns[0][3] + said + said
    assert got[1]["formatted"].count("<|im_end|>") == 3 and "</s>" not in got[1]["formatted"]
    assert [tuple(t) for t in got[2]["turns"]] == [("assistant", "<|im_turn|>")]
    assert chat.format_conversations(rows.limit(0)).count() == 0
    with pytest.raises(ValueError):
        chat.Template(start="<<SYS>>")


def test_packing_leaves_no_encoder_in_the_workers(spark):
    docs = spark.range(8).select(F.col("id").alias("doc_id"), F.lit("a zyxwv b").alias("text"))
    assert packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json"), 4096, 1).count() == 8

    def remembering(batches):
        import gc

        from carbonlens.llm.tokens import PieceEncoder

        for batch in batches:
            found = [x for x in gc.get_objects() if isinstance(x, PieceEncoder) and " zyxwv" in x.known]
            yield pa.RecordBatch.from_pydict({"n": [len(found)]})

    assert spark.range(8).mapInArrow(remembering, "n long").agg(F.sum("n")).first()[0] == 0
