"""Vectorised word scanning and hashing over Arrow text columns.

Words are maximal runs of characters other than the six ASCII blanks. Everything works on the UTF-8
bytes of a whole slice of documents at once, so the cost per word is a few machine operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
#: Documents are hashed in slices of about this many bytes; a longer document is a slice of its own.
SLICE_BYTES = 4 << 20

_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_M1, _M2 = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)
_S = np.uint64(32)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = x ^ (x >> _S)
    x = x * _M1
    x ^= x >> _S
    x *= _M2
    x ^= x >> _S
    return x


@dataclass
class Words:
    """The words of several documents in order; document ``d`` has words ``first[d]`` to ``first[d + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def documents(self) -> np.ndarray:
        """The document index of every word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word, read eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eight = np.ndarray((len(self.data) + 1,), "<u8", buffer=padded, strides=(1,))
        size = self.end - self.start
        h = mix(size.astype(np.uint64))
        active = np.arange(len(size))
        at = 0
        while len(active):
            left = np.minimum(size[active] - at, 8)
            part = eight[self.start[active] + at] & (np.uint64(0xFFFFFFFFFFFFFFFF) >> ((8 - left) * 8).astype(np.uint64))
            h[active] = mix((h[active] ^ part) * _M2 + _M1)
            at += 8
            active = active[size[active] > at]
        return h


def text_slices(texts: pa.Array | pa.ChunkedArray, size: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a text column into runs of documents of about ``size`` bytes each, with the index of their first.

    Arrow keeps the memory of texts that are no longer needed. It is given back after the last run, or workers would hold it between tasks.
    """
    at = 0
    for chunk in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        if not len(chunk):
            continue
        for low, high in bounded_runs(_offsets(chunk), size):
            yield at + low, chunk.slice(low, high - low)
        at += len(chunk)
    pa.default_memory_pool().release_unused()


def bounded_runs(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Cut rows into runs of about ``size`` bytes each; ``offsets`` has where each row starts, and the end."""
    low = 0
    while low < len(offsets) - 1:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + size, "right")) - 1)
        yield low, high
        low = high


def _offsets(texts: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    return np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)


def find_words(texts: pa.Array, lower: bool = False) -> Words:
    """Find the words of every document; null texts have none. ``lower`` maps A-Z to a-z first."""
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = _offsets(texts) if len(texts) else np.zeros(1, np.int64)
    low, high = int(offsets[0]), int(offsets[-1])
    data = np.frombuffer(texts.buffers()[2], np.uint8)[low:high] if high > low else np.zeros(0, np.uint8)
    if lower:
        data = _LOWER[data]
    bounds = offsets - low
    blank = _BLANK[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = blank[1:] | blank[:-1]
    edge[bounds] = True
    cuts = np.flatnonzero(edge)
    start, end = cuts[:-1], cuts[1:]
    keep = ~blank[start] if len(start) else np.zeros(0, bool)
    start, end = start[keep], end[keep]
    return Words(data, start, end, np.searchsorted(start, bounds))


def shingles(hashes: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """Hash of the ``size`` words from each position on; the last ``size - 1`` positions have none."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    salt = mix(np.array([seed * 2 + 1], np.uint64))[0] | np.uint64(1)
    total = np.full(n, salt)
    for i in range(size):
        total *= salt
        total += hashes[i : i + n]
    return mix(total)


def window_starts(words: Words, size: int) -> np.ndarray:
    """Word positions at which ``size`` words of one document begin."""
    last = words.first[1:] - size
    counts = np.maximum(last - words.first[:-1] + 1, 0)
    return ranges(words.first[:-1], counts)


def ranges(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers start[i] .. start[i] + count[i] - 1, one run after the other."""
    total = int(count.sum())
    if not total:
        return np.zeros(0, np.int64)
    before = np.cumsum(count) - count
    return np.arange(total) + np.repeat(start - before, count)


def column_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of the rows first[d] .. first[d + 1] - 1 for every d; zero where there are none."""
    out = np.zeros((len(first) - 1, *values.shape[1:]), np.float64)
    some = np.flatnonzero(np.diff(first))
    if len(some):
        out[some] = np.add.reduceat(values, first[:-1][some], axis=0, dtype=np.float64)
    return out
