"""Words and shingles of Arrow text columns as 64-bit hashes, with NumPy.

Texts are cut at ASCII bytes only, and no byte of a multi-byte UTF-8 character
is ASCII, so working on bytes finds the same words as working on characters.
Two different words (or shingles) share a hash with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Texts are hashed in blocks of about this many bytes, which bounds memory.
BLOCK_BYTES = 1 << 21

_RANDOM = np.random.default_rng(20240229)
_BYTE_VALUE = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_STEP = _RANDOM.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)

#: Bytes with A-Z mapped to a-z, all others unchanged.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: True for bytes that belong to a word: everything but ASCII white space.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ np.uint64(seed * 0xD6E8FEB86659FD93 & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of an odd base modulo 2**64 and their inverses, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.empty(0, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            inverse = pow(_BASE, -1, 1 << 64)
            factors = np.full((2, n), [[_BASE], [inverse]], dtype=np.uint64)
            factors[:, 0] = 1
            self.up, self.down = np.multiply.accumulate(factors, axis=1)
        return self.up, self.down


_POWERS = _Powers()


class Block(NamedTuple):
    """The words of some consecutive rows of a text column."""

    row: int  #: first row of the block
    first: np.ndarray  #: per row, the number of its first word; one more entry ends the last row
    hashes: np.ndarray  #: per word, its hash
    starts: np.ndarray  #: per word, its first byte in ``data``
    ends: np.ndarray  #: per word, the byte after its last
    data: np.ndarray  #: the block's text bytes

    def rows(self) -> Iterator[tuple[int, int, int]]:
        """(row, first word, word after the last) of every row."""
        bounds = self.first.tolist()
        for i in range(len(bounds) - 1):
            yield self.row + i, bounds[i], bounds[i + 1]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each row's offset; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    held = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return held, offsets


def blocks(column: pa.Array, in_word: np.ndarray = NOT_SPACE, lower: bool = True) -> Iterator[Block]:
    """Split a text column into words, block by block."""
    if not len(column):
        return
    held, offsets = text_bytes(column)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        upto = int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, side="right")) - 1
        upto = min(rows, max(upto, row + 1))
        data = held[offsets[row]:offsets[upto]]
        bounds = offsets[row:upto + 1] - offsets[row]
        if lower:
            data = LOWER[data]
        inside = np.zeros(len(data) + 1, dtype=bool)
        inside[:-1] = in_word[data]
        before = np.concatenate(([False], inside[:-1]))
        before[bounds] = False  # a text's first byte starts a word even if the last text ended in one
        starts = np.flatnonzero(inside & ~before)
        after = np.concatenate((inside[1:], [False]))
        after[bounds[1:][bounds[1:] > 0] - 1] = False
        ends = np.flatnonzero(inside & ~after) + 1
        if len(starts):
            up, down = _POWERS.upto(max(len(data), BLOCK_BYTES))
            values = _BYTE_VALUE[data] * up[:len(data)]
            values[~inside[:-1]] = 0
            hashes = mix(np.add.reduceat(values, starts) * down[starts])
        else:
            hashes = np.empty(0, dtype=np.uint64)
        yield Block(row, np.searchsorted(starts, bounds), hashes, starts, ends, data)
        row = upto


def shingles(hashes: np.ndarray, size: int = 5) -> np.ndarray:
    """Hashes of all runs of ``size`` words of one text, in order.

    A text with fewer words, but not none, has one shingle: all its words.
    """
    size = min(size, len(hashes))
    if not size:
        return hashes
    count = len(hashes) - size + 1
    total = hashes[:count] * _STEP[0]
    for j in range(1, size):
        total = total + hashes[j:j + count] * _STEP[j]
    return mix(total, size)
