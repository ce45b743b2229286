"""Which tokens of two tokenizers stand for the same stretches of text, and how common each pairing is.

Both tokenizers cut a text into tokens. Where a token of each ends at the same byte, a
group ends, and every token of one side in a group is linked to every one of the other. An
inverted index holds, for each pair of token ids, the documents in which the two are linked:
documents are numbered within blocks, and a block's postings are compressed bitmaps. Plane k of a
pair holds the documents whose number of links has bit k set. Bitmaps of one
block are joined where they are made; those of different blocks share no document, so their
population counts add up to the pair's document count. The postings then carry
the counts back to their blocks, where they become scores of documents.

Both tokenizers treat the stretches between a word's end and the next blank alone, so
each worker aligns a stretch once and remembers it.

Defined cases: a text that is null or empty, or that a tokenizer does not give back byte
for byte, has no tokens: its numbers are 0 and its digest is ''. Repeated rows count as
documents of their own. Other columns are ignored. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonlens.llm.common import documents, saved
from carbonlens.llm.tokens import SPACES, tokenizer_file

_CUT = re.compile(f"(?<=[^{SPACES}])(?= )")
_WIDE = re.compile(f"[{SPACES}] |\0")
MOST_PIECES = 250_000
GROUP_CHARS = 1 << 20
# A block ends after so many different pieces of its documents, and after 2**16 documents in any case.
BLOCK_PIECES = 1 << 19
BLOCK_DOCUMENTS = 1 << 16
_AFTER = ",|;"  # after an id: another of its side, the other side, the next group

_POSTINGS = pa.schema(
    [("block", pa.int64()), ("a", pa.int32()), ("b", pa.int32()), ("plane", pa.int32()), ("n_documents", pa.int64()), ("dense", pa.bool_()), ("documents", pa.binary())]
)
_DOCUMENTS = pa.schema(
    [("block", pa.int64()), ("place", pa.int32()), ("doc_id", pa.int64())]
    + [(n, pa.int64()) for n in ("n_a", "n_b", "n_groups", "n_links")]
    + [("groups_sha256", pa.string())]
)
_BOTH = pa.schema([*_POSTINGS, *list(_DOCUMENTS)[1:]])
_TYPES = {pa.int64(): "long", pa.int32(): "int", pa.bool_(): "boolean", pa.binary(): "binary", pa.string(): "string"}


def _ddl(schema: pa.Schema) -> str:
    return ", ".join(f"{f.name} {_TYPES[f.type]}" for f in schema)


def _whole(table: dict, n: int) -> pa.RecordBatch:
    """A batch with all columns of `_BOTH`, null where `table` has none."""
    return pa.RecordBatch.from_arrays([pa.array(table[f.name], f.type) if f.name in table else pa.nulls(n, f.type) for f in _BOTH], schema=_BOTH)


class Tokenizers:
    """The two tokenizers with the bytes of each of their tokens."""

    def __init__(self, bytes_file: str, pieces_file: str) -> None:
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        from carbonlens.llm.tokens import byte_letters

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_file(bytes_file)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=pieces_file)
        byte = {letter: b for b, letter in byte_letters().items()}
        tokens = self.a.get_vocab(with_added_tokens=False).items()
        self.a_bytes = [b""] * (1 + max(i for _, i in tokens))
        for token, i in tokens:
            self.a_bytes[i] = bytes(byte.get(c, 0) for c in token)
        self.b_bytes = [self._piece_bytes(self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        self.a_sizes, self.b_sizes = (np.array([*map(len, table)]) for table in (self.a_bytes, self.b_bytes))
        self.blank = self.b.piece_to_id("▁")
        # Every id as text, followed by each mark that can come after it.
        most = max(len(self.a_bytes), len(self.b_bytes))
        self.written = np.array([f"{i}{mark}" for i in range(most) for mark in _AFTER], object)

    @staticmethod
    def _piece_bytes(piece: str) -> bytes:
        code = re.fullmatch("<0x([0-9A-F]{2})>", piece)
        return bytes.fromhex(code[1]) if code else piece.replace("▁", " ").encode()

    def encode(self, pieces: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of both for texts that begin with a blank, which the second tokenizer adds itself."""
        a = [x.ids for x in self.a.encode_batch(pieces, add_special_tokens=False)]
        b = self.b.encode([p[1:] for p in pieces], num_threads=1)
        return a, [y if len(p) > 1 else [self.blank] for p, y in zip(pieces, b)]

    def returned(self, pieces: list[str], a: list[list[int]], b: list[list[int]]) -> list[bool]:
        """Whether both give back each piece byte for byte."""
        same = [True] * len(pieces)
        for table, ids in ((self.a_bytes, a), (self.b_bytes, b)):
            joined = lambda some: b"".join(map(table.__getitem__, chain.from_iterable(some)))
            if joined(ids) != "".join(pieces).encode():
                same = [x and joined([y]) == p.encode() for x, y, p in zip(same, ids, pieces)]
        return same


def _runs(sizes: np.ndarray, most: int = 1 << 21) -> Iterator[tuple[int, int]]:
    """Stretches whose sizes add up to about `most`, so that a group of very many links takes bounded memory."""
    total, start = np.cumsum(sizes), 0
    while start < len(sizes):
        end = max(start + 1, int(np.searchsorted(total, (total[start - 1] if start else 0) + most)))
        yield start, end
        start = end


class Aligner:
    """Aligned pieces of text, numbered in the order in which they were first seen."""

    def __init__(self, tokenizers: Tokenizers) -> None:
        self.tokenizers = tokenizers
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.texts: list[str | None] = []  # the groups as text, each with a mark after it; None where a tokenizer changed the piece
        self.numbers = array("q")  # per piece: n_a, n_b, n_groups, n_links and how many pairs come before its own
        self.pairs, self.times = array("q"), array("q")

    def learn(self, pieces: set[str]) -> None:
        """Align the pieces that are new, all at once: their tokens form one long row on each side."""
        new = list(pieces.difference(self.known))
        a, b = self.tokenizers.encode(new)
        same = self.tokenizers.returned(new, a, b)
        for piece in (p for p, s in zip(new, same) if not s):
            self.known[piece] = len(self.texts)
            self.texts.append(None)
            self.numbers.extend((0, 0, 0, 0, len(self.pairs)))
        if not all(same):
            new, a, b = (list(compress(x, same)) for x in (new, a, b))
        if not new:
            return
        n_a, n_b = (np.fromiter(map(len, ids), np.int64, len(ids)) for ids in (a, b))
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64, n.sum()) for ids, n in ((a, n_a), (b, n_b)))
        a_ends, b_ends = np.cumsum(self.tokenizers.a_sizes[a]), np.cumsum(self.tokenizers.b_sizes[b])
        cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
        # Up to which token of each side every group goes, and how many it has.
        a_to, b_to = np.searchsorted(a_ends, cuts) + 1, np.searchsorted(b_ends, cuts) + 1
        in_a, in_b = np.diff(a_to, prepend=0), np.diff(b_to, prepend=0)
        a_group, b_group = np.repeat(np.arange(len(cuts)), in_a), np.repeat(np.arange(len(cuts)), in_b)

        # The groups as text: of each group first the tokens of one side, then those of the other.
        a_mark, b_mark = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        a_mark[a_to - 1], b_mark[b_to - 1] = 1, 2
        row = np.empty(len(a) + len(b), np.int64)
        row[np.arange(len(a)) + (b_to - in_b)[a_group]] = len(_AFTER) * a + a_mark
        row[np.arange(len(b)) + a_to[b_group]] = len(_AFTER) * b + b_mark
        texts = self.tokenizers.written[row].tolist()
        ends = np.cumsum(n_a + n_b).tolist()
        self.known.update(zip(new, range(len(self.texts), len(self.texts) + len(new))))
        self.texts += ["".join(texts[start:end]) for start, end in zip([0, *ends], ends)]

        # Every token of one side with every token of its group on the other; equal pairs of a piece are counted.
        piece = np.repeat(np.arange(len(new)), n_a)
        keys, links = [], []
        for start, end in _runs(in_b[a_group]):
            group = a_group[start:end]
            own = in_b[group]
            other = np.repeat((b_to - in_b)[group] - (np.cumsum(own) - own), own) + np.arange(own.sum())
            key, n = np.unique(np.repeat(piece[start:end] << 32 | a[start:end] << 16, own) | b[other], return_counts=True)
            keys.append(key)
            links.append(n)
        keys, at = np.unique(np.concatenate(keys), return_inverse=True)
        links = np.bincount(at, np.concatenate(links)).astype(np.int64)
        of_piece = keys >> 32
        n_groups, n_links = np.bincount(piece[a_to - 1], minlength=len(new)), np.bincount(of_piece, links, len(new)).astype(np.int64)
        first = len(self.pairs) + np.searchsorted(of_piece, np.arange(len(new)))
        self.pairs.frombytes((keys & 0xFFFFFFFF).tobytes())
        self.times.frombytes(links.tobytes())
        self.numbers.frombytes(np.stack([n_a, n_b, n_groups, n_links, first], 1).tobytes())


_ALIGNERS: dict[tuple[str, str], Aligner] = {}


def aligner_of(bytes_file: str, pieces_file: str) -> Aligner:
    """This worker's aligner for two tokenizer files, with the pieces it knows from earlier tasks."""
    files = bytes_file, pieces_file
    if files not in _ALIGNERS:
        _ALIGNERS[files] = Aligner(Tokenizers(*files))
    return _ALIGNERS[files]


def _pieces(text: str) -> list[str]:
    """A blank and the text, cut before each blank that follows a word."""
    return _CUT.split(" " + text) if _WIDE.search(" " + text) else (" " + text).replace(" ", "\0 ").split("\0")[1:]


class _Block:
    """Documents numbered from 0, with the pieces that each of them holds."""

    def __init__(self) -> None:
        self.rows: list[tuple] = []
        self.places, self.pieces, self.times = [], [], []
        self.size = 0

    def add(self, doc_id: int | None, pieces: list[str], aligner: Aligner) -> None:
        numbers = np.frombuffer(aligner.numbers, np.int64).reshape(-1, 5)
        used = [*map(aligner.known.__getitem__, pieces)]
        texts = [*map(aligner.texts.__getitem__, used)]
        if not texts or None in texts:
            self.rows.append((doc_id, 0, 0, 0, 0, ""))
            return
        digest = hashlib.sha256("".join(texts)[:-1].encode()).hexdigest()
        different, times = np.unique(used, return_counts=True)
        self.places.append(np.full(len(different), len(self.rows)))
        self.pieces.append(different)
        self.times.append(times)
        self.size += len(different)
        self.rows.append((doc_id, *(times @ numbers[different, :4]).tolist(), digest))

    def batches(self, number: int, aligner: Aligner) -> Iterator[pa.RecordBatch]:
        """The documents, and the postings of all pairs in them."""
        n = len(self.rows)
        columns = dict(zip(_DOCUMENTS.names[2:], zip(*self.rows)))
        yield _whole({"block": np.full(n, number), "place": np.arange(n), **columns}, n)
        if not self.pieces:
            return
        pieces, times, places = map(np.concatenate, (self.pieces, self.times, self.places))
        first = np.append(np.array(aligner.numbers[4::5]), len(aligner.pairs))
        own = first[pieces + 1] - first[pieces]
        at = np.repeat(first[pieces] - (np.cumsum(own) - own), own) + np.arange(own.sum())
        keys = np.array(aligner.pairs)[at] << 16 | np.repeat(places, own)
        links = np.array(aligner.times)[at] * np.repeat(times, own)
        order = np.argsort(keys)
        keys, links = keys[order], links[order]
        starts = np.flatnonzero(np.diff(keys, prepend=-1))
        keys, links = keys[starts], np.add.reduceat(links, starts)
        for plane in range(int(links.max()).bit_length()):
            held = (links >> plane) & 1 == 1
            yield from self._plane(number, plane, keys[held], links[held] >> plane == 1)

    def _plane(self, number: int, plane: int, keys: np.ndarray, highest: np.ndarray) -> Iterator[pa.RecordBatch]:
        """One row for each pair: sorted 16-bit places of documents, or a bitmap where that is shorter.

        A document counts for its pair in the plane of its highest bit alone.
        """
        if not len(keys):
            return
        pairs, places = keys >> 16, (keys & 0xFFFF).astype("<u2")
        starts = np.flatnonzero(np.diff(pairs, prepend=-1))
        ends = np.append(starts[1:], len(pairs))
        pairs, counts = pairs[starts], np.add.reduceat(highest.astype(np.int64), starts)
        dense = (ends - starts) * 16 > len(self.rows)

        def rows(chosen: np.ndarray, documents: pa.Array) -> pa.RecordBatch:
            n = len(documents)
            known = {"block": np.full(n, number), "a": pairs[chosen] >> 16, "b": pairs[chosen] & 0xFFFF, "plane": np.full(n, plane)}
            return _whole({**known, "n_documents": counts[chosen], "dense": np.full(n, chosen is dense), "documents": documents}, n)

        if dense.any():
            bitmaps = []
            for start, end in zip(starts[dense], ends[dense]):
                bits = np.zeros(len(self.rows), bool)
                bits[places[start:end]] = True
                bitmaps.append(np.packbits(bits).tobytes())
            yield rows(dense, pa.array(bitmaps, pa.binary()))
        if not dense.all():
            sparse = ~dense
            lengths = (ends - starts)[sparse]
            offsets = np.concatenate([[0], 2 * np.cumsum(lengths)]).astype(np.int32)
            data = places[np.repeat(sparse, ends - starts)]
            yield rows(sparse, pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data)]))


def _index(docs: DataFrame, bytes_file: str, pieces_file: str) -> DataFrame:
    """Postings of all pairs of linked tokens, and the documents of each block."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block = aligner_of(bytes_file, pieces_file), _Block()
        number = TaskContext.get().partitionId() << 32

        def texts() -> Iterator[list[tuple[int | None, list[str]]]]:
            group, size = [], 0
            for batch in batches:
                for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                    text = text.as_py()
                    group.append((doc_id, _pieces(text) if text else []))
                    size += len(text or "")
                    if size >= GROUP_CHARS:
                        yield group
                        group, size = [], 0
            yield group

        for group in texts():
            if len(aligner.known) > MOST_PIECES:
                if block.rows:
                    yield from block.batches(number, aligner)
                aligner.forget()
                block, number = _Block(), number + 1
            aligner.learn({p for _, pieces in group for p in pieces})
            for doc_id, pieces in group:
                block.add(doc_id, pieces, aligner)
                if block.size >= BLOCK_PIECES or len(block.rows) == BLOCK_DOCUMENTS:
                    yield from block.batches(number, aligner)
                    block, number = _Block(), number + 1
        if block.rows:
            yield from block.batches(number, aligner)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scan, _ddl(_BOTH))


def pair_counts(postings: DataFrame) -> DataFrame:
    """For each pair of ids (a, b): in how many documents it is linked, and whether no other b has more for this a."""
    counts = saved(postings.groupBy("a", "b").agg(F.sum("n_documents").alias("count")), "pairs")
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    return counts.join(highest, "a").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best"))


_RESULT = [*_DOCUMENTS.names[2:7], "n_best", "count_sum", "groups_sha256"]


def _score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the postings of each block, and give every document its sums. Rows come block by block, postings first."""
    current, sums = None, np.zeros((2, BLOCK_DOCUMENTS), np.int64)
    for batch in batches:
        blocks = batch["block"].to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(blocks)]
        for start, end in zip(cuts, cuts[1:]):
            if start == end:
                continue
            if blocks[start] != current:
                current = blocks[start]
                sums[:] = 0
            part = batch.slice(start, end - start)
            postings = part.filter(part["place"].is_null())
            if len(postings):
                dense = np.asarray(postings["dense"])
                data = postings["documents"].to_pylist()
                places = [np.flatnonzero(np.unpackbits(np.frombuffer(d, np.uint8))) if full else np.frombuffer(d, "<u2") for d, full in zip(data, dense)]
                lengths = [*map(len, places)]
                links = 1 << postings["plane"].to_numpy().astype(np.int64)
                at = np.concatenate(places).astype(np.int64)
                np.add.at(sums[0], at, np.repeat(links * np.asarray(postings["best"]), lengths))
                np.add.at(sums[1], at, np.repeat(links * postings["count"].to_numpy(), lengths))
            docs = part.filter(part["place"].is_valid())
            if len(docs):
                best, total = sums[:, docs["place"].to_numpy()]
                found = {"n_best": pa.array(best), "count_sum": pa.array(total)}
                yield pa.RecordBatch.from_arrays([found[n] if n in found else docs[n] for n in _RESULT], names=_RESULT)


def align(docs: DataFrame, bytes_file: str, pieces_file: str) -> DataFrame:
    """One row per document: numbers of tokens, groups and links, how its links rank, and a digest of its groups.

    `n_best` counts links whose pair is linked in more documents than any other of its first
    id, ties included; `count_sum` adds up the document counts of all links.
    """
    index = saved(_index(docs, bytes_file, pieces_file), "postings")
    postings = index.where("place is null").select(*_POSTINGS.names)
    scores = saved(pair_counts(postings), "pair-counts")
    # There are ever more pairs as the corpus grows, so they are never sent to every task.
    scored = postings.join(scores.hint("merge"), ["a", "b"]).select("block", "plane", "dense", "documents", "count", "best")
    rows = scored.unionByName(index.where("place is not null").select(*_DOCUMENTS.names), allowMissingColumns=True)
    in_blocks = rows.repartition("block").sortWithinPartitions("block", "place")
    types = {n: "string" if n == "groups_sha256" else "long" for n in _RESULT}
    return in_blocks.mapInArrow(_score, ", ".join(f"{n} {t}" for n, t in types.items()))


def document_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Align a byte-level and a piece tokenizer on all documents."""
    return align(documents(spark, sf_dir), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
