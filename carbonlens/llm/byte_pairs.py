"""Byte-level BPE: encode texts to token ids by rank, and decode them again.

Texts are cut into words without a regular expression. Each character gets a
class, which looks one to two characters ahead, and each class is a transition
function on the few states a word can be in. Composing functions is associative,
so blocks of text are scanned side by side and joined afterwards. The words are
then merged pair by pair, lowest rank first, and remembered.

Defined cases: a null text is an empty one and gives no ids; other columns are
ignored; repeated rows give equal results; words of any length are merged.
"""

from __future__ import annotations

import base64
import heapq
import re
import sys
import unicodedata
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonlens.llm.common import documents
from carbonlens.llm.tokens import SPACES, tokenizer_file

# Character classes.
END, LETTER, NUMBER, OTHER, WHITE, SPACE, LONE, SHORT, LONG = range(9)
# SPACE and LONE: the last white space before a word, a blank or another one. SHORT and LONG: an apostrophe
# that can begin a contraction with one letter ('s 't 'm 'd) or two ('re 've 'll).

# States after a character.
START, JOINED, IN_WHITE, IN_LETTERS, IN_NUMBERS, IN_OTHERS, ONE_MORE, TWO_MORE, CONTRACTED = range(9)
_RUNS = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHERS}
_BLOCK = 128
_BATCH_CHARS = 1 << 20
_REMEMBERED = 600_000
_LONG_WORD = 200


def _step(state: int, kind: int) -> tuple[int, bool]:
    """The state after a character of class `kind`, and whether a word begins with it."""
    if kind in (END, LONE):
        return START, True
    if kind == SPACE:
        return JOINED, True
    if kind == WHITE:
        return IN_WHITE, state != IN_WHITE
    if kind == LETTER and state in (TWO_MORE, ONE_MORE):
        return (ONE_MORE if state == TWO_MORE else CONTRACTED), False
    if kind in (SHORT, LONG):
        if state not in (JOINED, IN_OTHERS):
            return (ONE_MORE if kind == SHORT else TWO_MORE), True
        kind = OTHER
    return _RUNS[kind], state not in (JOINED, _RUNS[kind])


@cache
def _functions() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All compositions of the classes' transition functions.

    Returns the function of each class, the composition table, the state each
    function leads to from each state, and where words begin.
    """
    states, kinds = range(9), range(9)
    basic = [tuple(_step(s, k)[0] for s in states) for k in kinds]
    every = list(dict.fromkeys(basic))
    for f in every:  # grows while it is read
        for g in basic:
            both = tuple(g[f[s]] for s in states)
            if both not in every:
                every.append(both)
    number = {f: i for i, f in enumerate(every)}
    compose = np.array([[number[tuple(g[f[s]] for s in states)] for g in every] for f in every], np.uint16)
    begins = np.array([[_step(s, k)[1] for k in kinds] for s in states])
    return np.array([number[f] for f in basic], np.uint16), compose, np.array(every, np.uint8), begins


@cache
def _classes() -> np.ndarray:
    """LETTER, NUMBER, OTHER or WHITE for each code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)], np.uint8)
    table[[c for c in range(0x3001) if re.match(f"[{SPACES}]", chr(c))]] = WHITE
    return table


def _scan(functions: np.ndarray) -> np.ndarray:
    """The state after each character, from START on."""
    _, compose, leads, _ = _functions()
    n, rows = len(functions), -(-len(functions) // _BLOCK)
    if rows <= 1:
        state, out = START, np.empty(n, np.uint8)
        for i, f in enumerate(functions.tolist()):
            out[i] = state = leads[f, state]
        return out
    padded = np.resize(functions, rows * _BLOCK)
    blocks = np.ascontiguousarray(padded.reshape(rows, _BLOCK).T)
    for i in range(1, _BLOCK):
        blocks[i] = compose[blocks[i - 1], blocks[i]]
    entered = np.concatenate([[START], _scan(blocks[-1])[:-1]])
    return leads[blocks, entered].T.reshape(-1)[:n]


def word_starts(points: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether a word begins at each code point. Texts end at the places `ends`, which hold a separator each."""
    kinds = _classes()[points]
    kinds[ends] = END
    white = kinds == WHITE
    after = np.append(points[1:], 0)
    last = white & (np.append(kinds[1:], END) != WHITE) & (np.append(kinds[1:], END) != END)
    kinds[last] = np.where(points[last] == 32, SPACE, LONE)
    marks = np.flatnonzero((points == 39) & (kinds == OTHER))
    if len(marks):
        one, two = after[marks], np.append(after[1:], 0)[marks]
        kinds[marks[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
        longer = ((two == ord("e")) & ((one == ord("r")) | (one == ord("v")))) | ((one == ord("l")) & (two == ord("l")))
        kinds[marks[longer]] = LONG
    of_class, _, _, begins = _functions()
    states = _scan(of_class[kinds])
    return begins[np.concatenate([[START], states[:-1]]), kinds]


class BytePairs:
    """A vocabulary of byte strings by rank."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)}
        by_id = [b""] * (max(self.ranks.values()) + 1)
        for word, rank in self.ranks.items():
            by_id[rank] = word
        self.sizes = np.array([len(w) for w in by_id])
        self.places = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(by_id), np.uint8)
        self.known: dict[bytes, bytes] = {}

    def merge(self, word: bytes) -> bytes:
        """Ids of a word: the neighbours with the lowest joint rank merge first, the leftmost of equals."""
        ranks, never = self.ranks, len(self.sizes)
        if word in ranks:
            return array("I", [ranks[word]]).tobytes()
        if len(word) > _LONG_WORD:
            return self._merge_long(word)
        cuts = list(range(len(word) + 1))
        joint = [ranks.get(word[i : i + 2], never) for i in range(len(word) - 1)]
        while joint and (least := min(joint)) < never:
            i = joint.index(least)
            del cuts[i + 1], joint[i]
            if i < len(joint):
                joint[i] = ranks.get(word[cuts[i] : cuts[i + 2]], never)
            if i:
                joint[i - 1] = ranks.get(word[cuts[i - 1] : cuts[i + 1]], never)
        return array("I", [ranks[word[a:b]] for a, b in zip(cuts, cuts[1:])]).tobytes()

    def _merge_long(self, word: bytes) -> bytes:
        """As `merge`, with a heap of the joint ranks."""
        ranks, n = self.ranks, len(word)
        after, before = list(range(1, n + 2)), list(range(-1, n))
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(word[i : i + 2])) is not None]
        heapq.heapify(heap)
        gone = bytearray(n + 1)

        def offer(i: int) -> None:
            if i >= 0 and after[i] < n and (r := ranks.get(word[i : after[after[i]]])) is not None:
                heapq.heappush(heap, (r, i, after[after[i]]))

        while heap:
            _, i, end = heapq.heappop(heap)
            if gone[i] or after[i] >= n or after[after[i]] != end:
                continue
            gone[after[i]] = 1
            after[i] = end
            before[end] = i
            offer(i)
            offer(before[i])
        starts = [i for i in range(n) if not gone[i]]
        return array("I", [ranks[word[i : after[i]]] for i in starts]).tobytes()

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Packed little-endian unsigned 32-bit ids of each text."""
        joined = "\0".join(texts) + "\0"
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        starts = np.flatnonzero(word_starts(points, ends))
        widths = 1 + (points > 0x7F).astype(np.int64) + (points > 0x7FF) + (points > 0xFFFF)
        places = (np.cumsum(widths) - widths)[starts].tolist()
        data, known = joined.encode(), self.known
        words = [data[a:b] for a, b in zip(places, places[1:] + [len(data)])]
        if len(known) > _REMEMBERED:
            known.clear()
        for word in set(words).difference(known):
            known[word] = self.merge(word)
        first = 0
        for last in np.searchsorted(starts, ends).tolist():
            yield b"".join(map(known.__getitem__, words[first:last]))
            first = last + 1

    def offsets(self, ids: bytes) -> bytes:
        """Where in the text's bytes each id begins, packed like the ids."""
        sizes = self.sizes[np.frombuffer(ids, "<u4")]
        return (np.cumsum(sizes) - sizes).astype("<u4").tobytes()

    def decode(self, ids: bytes, offsets: bytes) -> bytes:
        """The bytes that the ids stand for. Both may be the same stretch of a longer text."""
        numbers, at = np.frombuffer(ids, "<u4"), np.frombuffer(offsets, "<u4").astype(np.int64)
        if not len(numbers):
            return b""
        sizes = self.sizes[numbers]
        source = np.repeat(self.places[numbers] - (at - at[0]), sizes)
        return self.bytes[source + np.arange(len(source))].tobytes()


_VOCABULARIES: dict[str, BytePairs] = {}


def vocabulary(path: str) -> BytePairs:
    """This worker's copy of a rank file."""
    if path not in _VOCABULARIES:
        _VOCABULARIES[path] = BytePairs(path)
    return _VOCABULARIES[path]


def _groups(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in order, in lists of about _BATCH_CHARS characters."""
    group, size = [], 0
    for text in texts:
        group.append(text.as_py() or "")
        size += len(group[-1])
        if size >= _BATCH_CHARS:
            yield group
            group, size = [], 0
    if group:
        yield group


def encode(docs: DataFrame, path: str) -> DataFrame:
    """doc_id, ids and offsets: packed unsigned 32-bit token ids and the byte of the text at which each begins."""

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = vocabulary(path)
        for batch in batches:
            done = 0
            for group in _groups(batch["text"]):
                ids = list(pairs.encode(group))
                columns = [batch["doc_id"].slice(done, len(ids)), pa.array(ids, pa.binary()), pa.array(map(pairs.offsets, ids), pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "ids", "offsets"])
                done += len(ids)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encoded, "doc_id long, ids binary, offsets binary")


def decode(encoded: DataFrame, path: str) -> DataFrame:
    """doc_id, ids and the decoded bytes."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = vocabulary(path)
        for batch in batches:
            texts = [pairs.decode(i.as_py(), o.as_py()) for i, o in zip(batch["ids"], batch["offsets"])]
            columns = [batch["doc_id"], batch["ids"], pa.array(texts, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids", "offsets").mapInArrow(decoded, "doc_id long, ids binary, decoded binary")


def document_byte_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode all documents, decode the ids, and digest both."""
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    out = decode(encode(documents(spark, sf_dir), path), path)
    n_tokens = (F.octet_length("ids") / 4).cast("long")
    return out.select("doc_id", n_tokens.alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
