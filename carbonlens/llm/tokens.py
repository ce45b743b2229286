"""Encoding with a tokenizer file, remembering the pieces between spaces.

No token of the tokenizers used here spans the start of a run of white space,
so a text is the sum of its pieces. Most pieces recur: each worker encodes a
piece once and looks it up afterwards.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from collections.abc import Callable, Iterator
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# White space as the tokenizers' split patterns see it.
SPACES = "\t-\r \x85\xa0" + "{}{}-{}{}{}{}{}{}".format(*map(chr, (0x1680, 0x2000, 0x200A, 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))
_PIECES = re.compile(f"[{SPACES}]*[^{SPACES}]+|[{SPACES}]+")
# What follows a space or line feed where a plain cut before each of these would be wrong: more white space, or nothing.
_NO_WORD = {"", *re.findall(f"[{SPACES}]", "".join(map(chr, range(0x3001))))}

# Texts are cut together up to so many bytes, or alone if longer.
BYTES_AT_ONCE = 2 << 20
# An encoder remembers pieces of so many characters, and words of as many: some 300 MB with both.
MAX_CHARS = 6_000_000

_ID = attrgetter("id")
_ENCODERS: dict[str, "PieceEncoder"] = {}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in `folder`, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> dict[int, str]:
    """How byte-level tokenizers write bytes: printable ones as themselves, the rest in order from U+0100."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return {b: chr(b if b in plain else next(rest)) for b in range(256)}


class PieceEncoder:
    """Encodes whole texts to packed little-endian unsigned 32-bit ids, without special tokens.

    Words are remembered apart from the pieces they occur in, with marks after
    them or without: pieces are soon put together again, words take long to encode.
    Of each, a bounded number of characters is kept, with equal results.
    """

    def __init__(self, path: str, max_chars: int = MAX_CHARS) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model, self.normalizer, self.splitter = self.tokenizer.model, self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.keeps_space = self.splitter.pre_tokenize_str(" a")[0][0] != "a"
        self.lowers = self.normalizer is not None and self.normalizer.normalize_str("A") == "a"
        self.letters = byte_letters()
        self.space = self.letters[ord(" ")] if self.keeps_space else ""
        self.max_chars = max_chars
        self.words: dict[str, bytes] = {}
        self.word_chars = 0
        self._forget()

    def _word(self, word: str) -> bytes:
        """Ids of letters with at most a space before them: one word to every splitter used here.

        Empty if the normalizer takes marks off the letters, which then belong with what follows.
        """
        if word.isascii():
            text = (word.lower() if self.lowers else word).replace(" ", self.space)
        else:
            text = self.normalizer.normalize_str(word) if self.normalizer else word
            if self.normalizer and not text.removeprefix(" ").isalpha():
                return b""
            text = text if self.keeps_space else text.lstrip(" ")
            text = text.encode().decode("latin-1").translate(self.letters)
        return array("I", map(_ID, self.model.tokenize(text))).tobytes()

    def _any(self, text: str) -> bytes:
        """Ids of any text by the tokenizer's own normalizer, splitter and model."""
        text = self.normalizer.normalize_str(text) if self.normalizer else text
        return array("I", [t.id for word, _ in self.splitter.pre_tokenize_str(text) for t in self.model.tokenize(word)]).tobytes()

    def _piece(self, piece: str) -> bytes:
        if piece[:1] == "\n" and piece[1:].strip() == piece[1:] != "":
            return self._any("\n") + self._piece(piece[1:])
        letters = piece.rstrip(string.punctuation)
        if not letters.removeprefix(" ").isalpha():
            return self._any(piece)
        ids = self._kept(letters, self._word)
        if not ids:
            return self._any(piece)
        return ids + self._kept(piece[len(letters) :], self._any) if letters != piece else ids

    def _kept(self, word: str, encode: Callable[[str], bytes]) -> bytes:
        ids = self.words.get(word)
        if ids is None:
            if self.word_chars > self.max_chars:
                # Long words seldom recur.
                self.words = {w: i for w, i in self.words.items() if len(w) <= 8}
                self.word_chars = sum(map(len, self.words))
                if self.word_chars > self.max_chars // 2:
                    self.words, self.word_chars = {}, 0
            ids = self.words[word] = encode(word)
            self.word_chars += len(word)
        return ids

    def _forget(self) -> None:
        """Start anew with the ids of pieces: of plain cuts, and of texts with longer white space."""
        self.known: dict[str, bytes] = {"": b""}
        self.spaced: dict[str, bytes] = {}
        self.known_chars = 0

    def _joined(self, cut: list[str], new: set[str], known: dict[str, bytes]) -> bytes:
        for piece in new:
            known[piece] = self._piece(piece)
            self.known_chars += len(piece)
        return b"".join(map(known.__getitem__, cut))

    def encode(self, text: str) -> bytes:
        if self.known_chars > self.max_chars:
            self._forget()
        cut = text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")
        new = set(cut).difference(self.known)
        # Pieces that show a plain cut to be wrong are never remembered as such, so they are always new.
        if "\0" in text or any(map(_cut_wrong, new)):
            cut = _PIECES.findall(text)
            return self._joined(cut, set(cut).difference(self.spaced), self.spaced)
        return self._joined(cut, new, self.known)

    def encode_all(self, texts: pa.Array) -> Iterator[bytes]:
        """What `encode` gives for each text; a null one is empty.

        Arrow cuts many texts at once and finds their distinct pieces, so only these are looked up one by one.
        """
        texts = texts.fill_null("")
        run = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64) // BYTES_AT_ONCE
        firsts = np.flatnonzero(np.diff(run, prepend=-1)).tolist()
        for first, end in zip(firsts, [*firsts[1:], len(texts)]):
            yield from self._encode_run(texts.slice(first, end - first))

    def _encode_run(self, texts: pa.Array) -> Iterator[bytes]:
        if self.known_chars > self.max_chars:
            self._forget()
        marked = pc.replace_substring(pc.replace_substring(texts, " ", "\0 "), "\n", "\0\n")
        cut = pc.split_pattern(marked, "\0")
        pieces = cut.flatten().dictionary_encode()
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [p for p in distinct if p not in self.known]
        wrong_cuts = set(filter(_cut_wrong, new))
        for piece in new:
            if piece not in wrong_cuts:
                self.known[piece] = self._piece(piece)
                self.known_chars += len(piece)
        ids = [self.known.get(p, b"") for p in distinct]
        # The ids of all pieces lie one after the other in the data of this array.
        joined = pa.array(ids, pa.large_binary()).take(pieces.indices)
        _, places, data = joined.buffers()
        ends = cut.offsets.to_numpy() - cut.offsets[0].as_py()
        bounds = np.frombuffer(places, np.int64)[ends].tolist()
        again = pc.match_substring(texts, "\0").to_numpy(zero_copy_only=False)
        if wrong_cuts:
            wrong = np.fromiter((p in wrong_cuts for p in distinct), bool)[pieces.indices.to_numpy()]
            again = again | (np.diff(np.concatenate([[0], np.cumsum(wrong)])[ends]) > 0)
        data = memoryview(data or b"")
        for i, (start, end) in enumerate(zip(bounds, bounds[1:])):
            yield self.encode(texts[i].as_py()) if again[i] else bytes(data[start:end])


def _cut_wrong(piece: str) -> bool:
    """Whether a piece shows that its text must not be cut before every space and line feed."""
    return piece[1:2] in _NO_WORD and piece[:1] in (" ", "\n")


def encoder(path: str, kept: dict[str, PieceEncoder] | None = None, max_chars: int = MAX_CHARS) -> PieceEncoder:
    """This worker's encoder for a tokenizer file, made once and held in `kept`.

    Tasks that pass the value of a broadcast variable share the encoder while they use
    that variable. The worker's later tasks drop it with all the pieces it remembers.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    kept = _ENCODERS if kept is None else kept
    if path not in kept:
        kept[path] = PieceEncoder(path, max_chars)
    return kept[path]
