"""Words of whole Arrow text batches as numpy arrays.

Words are runs of bytes between separators.  All separators are ASCII, so the
byte runs are the character runs of the UTF-8 text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Space, tab, line feed, vertical tab, form feed and carriage return.
SPACES = (0x20, *range(0x09, 0x0E))
CHUNK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


@dataclass
class Words:
    """Words of some texts: byte range and hash of each word, and where each text's words begin."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    def joined(self, which: np.ndarray | slice = slice(None)) -> tuple[bytes, np.ndarray]:
        """The chosen words, a space after each, and where each begins (and the last ends)."""
        start, size = self.start[which], self.end[which] - self.start[which] + 1
        ends = np.cumsum(size)
        at = np.repeat(start - ends + size, size) + np.arange(int(ends[-1]) if len(ends) else 0)
        out = self.data[np.minimum(at, len(self.data) - 1)]
        out[ends - 1] = 0x20
        return out.tobytes(), np.concatenate(([0], ends))


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Slices of about ``size`` bytes, each with the index of its first text; a longer text stands alone."""
    ends = np.cumsum(np.diff(_buffers(texts)[0]))
    at = 0
    while at < len(texts):
        base = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, base + size, side="right")))
        yield at, texts.slice(at, to - at)
        at = to


def _buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if not len(texts) or offsets is None:
        return np.zeros(len(texts) + 1, np.int64), np.zeros(0, np.uint8)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return offsets.astype(np.int64) - offsets[0], data


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    def table(base: int) -> np.ndarray:
        out = np.ones(1 << bits, np.uint64)
        for k in range(bits):
            n = 1 << k
            np.multiply(out[:n], np.uint64(pow(base, n, 1 << 64)), out=out[n : 2 * n])
        return out

    return table(BASE), table(INVERSE)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=8)
def _table(separators: tuple[int, ...]) -> np.ndarray:
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    return inside


@lru_cache(maxsize=1)
def _plain() -> np.ndarray:
    return ~_table(tuple(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"))


def words(
    texts: pa.Array, lower: bool = False, separators: tuple[int, ...] = SPACES, marks: tuple[int, ...] = ()
) -> Words:
    """The words of each text; null counts as empty.

    ``lower`` maps A-Z to a-z first.  Runs of ``marks`` beside an ASCII letter
    or digit are cut off from it as words of their own.
    """
    offsets, data = _buffers(texts)
    if lower:
        upper = (data >= 65) & (data <= 90)
        data = data + (upper.astype(np.uint8) << 5)
    inside = _table(separators)[data]
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, none, none, none.astype(np.uint64), np.zeros(len(offsets), np.int64))
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    before = np.concatenate(([False], inside[:-1]))
    before[cuts] = False
    after = np.concatenate((inside[1:], [False]))
    after[cuts - 1] = False
    if marks:
        mark, plain = ~_table(marks)[data], _plain()[data]
        turns = np.flatnonzero((mark[1:] & plain[:-1]) | (plain[1:] & mark[:-1]))
        before[turns + 1] = False
        after[turns] = False
    start, end = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    up, down = _powers(max(20, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * down[start])
    return Words(data, start, end, hashes, np.searchsorted(start, offsets))


def owner(first: np.ndarray) -> np.ndarray:
    """For each word, the index of its text."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))
