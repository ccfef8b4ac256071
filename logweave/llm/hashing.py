"""Polynomial hashes of byte spans and words, vectorised over blocks of texts.

A block is a run of rows of an Arrow string column, seen as one byte array. The prefix sums
`sum(code[b[j]] * BASE**j)` modulo 2**64 give the hash of any span from two look-ups, so
spans of every length cost the same. Over a thousand codes, two that alternate in certain patterns
cancel out in such a sum, so the content of long spans is digested instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1
# Texts are handled in blocks of about this many bytes, so that the arrays stay in cache.
# A longer text makes a block of its own.
BLOCK_BYTES = 1 << 20

# Spans of more codes than this are digested by `SpanHasher.contents`.
LONG_SPAN = 256

_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits (one-to-one)."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
_ASCII_LOWER = np.arange(256, dtype=np.uint8)
_ASCII_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse, at least n + 1 of each."""
    global _powers, _inverses
    if len(_powers) <= n:
        size = max(n + 1, BLOCK_BYTES + BLOCK_BYTES // 4)
        step = np.full(size, BASE, np.uint64)
        step[0] = 1
        _powers = np.cumprod(step)
        step = np.full(size, pow(BASE, -1, 1 << 64), np.uint64)
        step[0] = 1
        _inverses = np.cumprod(step)
    return _powers, _inverses


class SpanHasher:
    """Hashes of any spans of a sequence of 64-bit codes."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.powers, self.inverses = _tables(len(codes))
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * self.powers[: len(codes)], out=self.sums[1:])

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of codes[start:end] for each pair of positions; equal spans have equal hashes."""
        return mix((self.sums[end] - self.sums[start]) * self.inverses[start])

    def contents(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of each span, also safe for long ones. Best for spans that hardly overlap."""
        found = self.spans(start, end)
        for i in np.flatnonzero(end - start > LONG_SPAN):
            digest = hashlib.blake2b(self.codes[start[i] : end[i]].tobytes(), digest_size=8).digest()
            found[i] = int.from_bytes(digest, "little")
        return found

    def runs(self, length: int) -> np.ndarray:
        """Hash of every run of `length` codes, by its start."""
        n = len(self.sums) - length
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self.sums[length:] - self.sums[:n]) * self.inverses[:n])


@dataclass
class Block:
    """Rows first..last of a column; text r is data[ends[r] : ends[r + 1]] for r from 0."""

    first: int
    last: int
    data: np.ndarray
    ends: np.ndarray


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of whole texts; a null text is an empty one."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + block_bytes, "right")) - 1)
        yield Block(first, last, data[ends[first] : ends[last]], ends[first : last + 1] - ends[first])
        first = last


@dataclass
class Words:
    """Words of a block: hash and byte range of each; text r has the words bounds[r] : bounds[r + 1]."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def lowered(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z as a-z."""
    return _ASCII_LOWER[data]


def words_of(block: Block, lower: bool = True, cuts: np.ndarray | None = None) -> Words:
    """White-space separated words of a block; with `lower`, A-Z count as a-z. Words are also cut at the byte positions `cuts`."""
    data = lowered(block.data) if lower else block.data
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_IS_SPACE[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    # The end of a text also ends a word when the next text starts with one.
    joints = np.unique(block.ends[1:-1] if cuts is None else np.concatenate([block.ends[1:-1], cuts]))
    joints = joints[inside[joints] & inside[joints + 1]]
    if len(joints):
        edges = np.sort(np.concatenate([edges, joints, joints]))
    starts, ends = edges[0::2], edges[1::2]
    return Words(SpanHasher(BYTE_CODES[data]).contents(starts, ends), starts, ends, np.searchsorted(starts, block.ends))
