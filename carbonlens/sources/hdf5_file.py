"""Reading arrays out of an HDF5 file held in memory.

Covers what the archive's granule files use: superblock version 0, nested
groups, and one-dimensional arrays of numbers or fixed-length text, stored
in one piece or in chunks that may be shuffled and deflated. The layout is that
of the published HDF5 file format. Anything else raises `UnreadableFile` with the reason.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np

SIGNATURE = b"\x89HDF\r\n\x1a\n"
_NOWHERE = 2**64 - 1
# Message types in an object's header.
_SPACE, _TYPE, _LAYOUT, _FILTERS, _CONTINUED, _GROUP = 1, 3, 8, 11, 16, 17
_DEFLATE, _SHUFFLE = 1, 2


class UnreadableFile(ValueError):
    """The payload is no complete HDF5 file, or uses a feature outside the ones above."""


@dataclass
class Dataset:
    """One array: its element type, its length, and where its bytes lie."""

    data: bytes
    dtype: np.dtype
    length: int
    address: int = _NOWHERE
    chunk: int = 0  # elements per chunk, 0 for an array stored in one piece
    filters: list[int] = field(default_factory=list)

    def __len__(self) -> int:
        return self.length

    def read(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Elements from `start` to `stop`; only the chunks that hold them are unpacked."""
        stop = self.length if stop is None else min(stop, self.length)
        out = np.zeros(max(0, stop - start), self.dtype)  # space never written is zero
        if self.address == _NOWHERE or not len(out):
            return out
        if not self.chunk:
            return np.frombuffer(self.data, self.dtype, len(out), self.address + start * self.dtype.itemsize)
        for first, size, skipped, address in _chunks(self.data, self.address):
            if first < stop and first + self.chunk > start:
                part = self._unpack(self.data[address : address + size], skipped)
                a, b = max(start, first), min(stop, first + self.chunk)
                out[a - start : b - start] = part[a - first : b - first]
        return out

    def _unpack(self, data: bytes, skipped: int) -> np.ndarray:
        for i, kind in reversed(list(enumerate(self.filters))):
            if skipped >> i & 1:
                continue
            if kind == _DEFLATE:
                data = zlib.decompress(data)
            elif kind == _SHUFFLE:
                data = np.frombuffer(data, np.uint8).reshape(self.dtype.itemsize, -1).T.tobytes()
            else:
                raise UnreadableFile(f"unknown filter {kind}")
        return np.frombuffer(data, self.dtype)


def _chunks(data: bytes, node: int) -> Iterator[tuple[int, int, int, int]]:
    """First element, stored size, skipped filters and address of every chunk below a tree node."""
    level, used = struct.unpack_from("<xBH", data, node + 4)
    for i in range(used):
        # A key holds size, mask, and one offset for the array and one within the element.
        size, skipped, first, _, child = struct.unpack_from("<IIQQQ", data, node + 24 + i * 32)
        if level:
            yield from _chunks(data, child)
        else:
            yield first, size, skipped, child


def _messages(data: bytes, header: int) -> dict[int, bytes]:
    """The messages of an object's header by type, its continuations included."""
    version, size = data[header], struct.unpack_from("<I", data, header + 8)[0]
    if version != 1:
        raise UnreadableFile(f"object header version {version}")
    found, blocks = {}, [(header + 16, size)]
    while blocks:
        at, size = blocks.pop()
        end = at + size
        while at + 8 <= end:
            kind, length = struct.unpack_from("<HH", data, at)
            body = data[at + 8 : at + 8 + length]
            if kind == _CONTINUED:
                blocks.append(struct.unpack_from("<QQ", body))
            found[kind] = body
            at += 8 + length
    return found


def _dtype(message: bytes) -> np.dtype:
    kind, bits, size = message[0] & 15, message[1], struct.unpack_from("<I", message, 4)[0]
    order = ">" if bits & 1 else "<"
    if kind == 0:
        return np.dtype(f"{order}{'i' if bits & 8 else 'u'}{size}")
    if kind == 1:
        return np.dtype(f"{order}f{size}")
    if kind == 3:
        return np.dtype(f"S{size}")
    raise UnreadableFile(f"element type {kind}")


def _filters(message: bytes | None) -> list[int]:
    if message is None:
        return []
    found, at = [], 8 if message[0] == 1 else 2
    for _ in range(message[1]):
        kind, named, _, values = struct.unpack_from("<HHHH", message, at)
        if message[0] == 1:
            at += 8 + (named + 7) // 8 * 8 + 4 * (values + values % 2)
        elif kind < 256:  # such filters have no name, nor its length
            values = struct.unpack_from("<H", message, at + 4)[0]
            at += 6 + 4 * values
        else:
            at += 8 + named + 4 * values
        found.append(kind)
    return found


def _dataset(data: bytes, messages: dict[int, bytes]) -> Dataset:
    space, layout = messages[_SPACE], messages[_LAYOUT]
    dims = struct.unpack_from(f"<{space[1]}Q", space, 8 if space[0] == 1 else 4)
    if len(dims) > 1:
        raise UnreadableFile(f"array of {len(dims)} dimensions")
    out = Dataset(data, _dtype(messages[_TYPE]), dims[0] if dims else 1, filters=_filters(messages.get(_FILTERS)))
    if layout[0] != 3 or layout[1] not in (1, 2):
        raise UnreadableFile(f"storage layout {layout[0]}, {layout[1]}")
    if layout[1] == 1:
        out.address = struct.unpack_from("<Q", layout, 2)[0]
    else:
        out.address, out.chunk = struct.unpack_from("<QI", layout, 3)
    return out


def _links(data: bytes, tree: int, heap: int) -> Iterator[tuple[str, int]]:
    """Name and header address of everything in a group."""
    names = struct.unpack_from("<Q", data, heap + 24)[0]
    level, used = struct.unpack_from("<xBH", data, tree + 4)
    for i in range(used):
        child = struct.unpack_from("<Q", data, tree + 32 + i * 16)[0]
        if level:
            yield from _links(data, child, heap)
            continue
        for k in range(struct.unpack_from("<H", data, child + 6)[0]):
            name, header = struct.unpack_from("<QQ", data, child + 8 + k * 40)
            start = names + name
            yield data[start : data.index(b"\0", start)].decode(), header


def _walk(data: bytes, header: int, path: str) -> Iterator[tuple[str, Dataset]]:
    messages = _messages(data, header)
    if _GROUP in messages:
        for name, child in _links(data, *struct.unpack_from("<QQ", messages[_GROUP])):
            yield from _walk(data, child, f"{path}/{name}" if path else name)
    else:
        yield path, _dataset(data, messages)


def datasets(payload: bytes) -> dict[str, Dataset]:
    """Every array of a file by its path, such as `Sounding/operation_mode`."""
    if not payload:
        raise UnreadableFile("empty")
    if payload[:8] != SIGNATURE:
        raise UnreadableFile("web page" if payload.lstrip()[:1] == b"<" else "no HDF5 signature")
    if len(payload) < 96 or payload[8] != 0:
        raise UnreadableFile("cut off" if len(payload) < 96 else f"superblock version {payload[8]}")
    end = struct.unpack_from("<Q", payload, 40)[0]
    if len(payload) < end:
        raise UnreadableFile(f"cut off: {len(payload)} of {end} bytes")
    try:
        return dict(_walk(payload, struct.unpack_from("<Q", payload, 64)[0], ""))
    except (struct.error, IndexError, KeyError, UnicodeDecodeError) as e:
        raise UnreadableFile(f"damaged: {e!r}") from e
