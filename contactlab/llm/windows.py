"""Vectorised hashing of fixed-length windows over streams of symbols (bytes or hashed words).

A stream is one NumPy array holding the symbols of many documents end to end.
Windows never cross a document's end.  Window hashes are polynomial hashes
modulo 2**64 taken from one prefix sum, so any span costs two look-ups.

Windows are grouped into *paths*: runs of consecutive windows whose smallest
k-gram (their anchor) is the same one.  Equal windows always have equal
anchors at equal distances, wherever they occur, so comparing paths that share
an anchor finds every repeated window without writing a row per window.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
LOW_32 = np.uint64(0xFFFFFFFF)
HIGH_32 = np.uint64(0xFFFFFFFF00000000)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, extended on demand."""

    def __init__(self, base: np.uint64):
        self.base = base
        self.inverse = np.uint64(pow(int(base), -1, 1 << 64))
        self.up = self.down = np.ones(1, np.uint64)

    def to(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << (n - 1).bit_length()
            self.up, self.down = (
                np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, b)]), dtype=np.uint64)
                for b in (self.base, self.inverse)
            )
        return self.up[:n], self.down[:n]


_POWERS = _Powers(BASE)


class SpanHasher:
    """Hashes of arbitrary spans of one stream."""

    def __init__(self, symbols: np.ndarray):
        up, self._down = _POWERS.to(len(symbols) + 1)
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * up[:-1], out=self._sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])

    def every(self, length: int) -> np.ndarray:
        """Unscrambled hash of the span of ``length`` symbols at every position."""
        return (self._sums[length:] - self._sums[:-length]) * self._down[: len(self._sums) - length]


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values, in log2(width) passes."""
    done = 1
    while done * 2 <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[: len(values) - (width - done)], values[width - done :]) if done < width else values


class Paths(NamedTuple):
    """One row per path: its document's index in the stream, first window (in symbols from the
    document's start), number of windows, distance from its start to its anchor, and the hashes of
    its anchor and of all it spans."""

    doc: np.ndarray
    start: np.ndarray
    count: np.ndarray
    reach: np.ndarray
    anchor: np.ndarray
    path: np.ndarray


def paths(symbols: np.ndarray, doc_starts: np.ndarray, length: int, gram: int) -> Paths:
    """Cut all windows of ``length`` symbols into paths with one anchor of ``gram`` symbols each.

    ``doc_starts`` has one entry more than there are documents.  Documents
    shorter than a window have no path.
    """
    n = len(symbols)
    if n < length:
        none = np.zeros(0, np.int64)
        return Paths(none, none, none, none, *(none.astype(np.uint64),) * 2)
    hasher = SpanHasher(symbols)
    keys = hasher.every(gram)
    keys ^= keys >> np.uint64(29)
    keys *= np.uint64(0xBF58476D1CE4E5B9)
    keys &= HIGH_32
    keys |= np.arange(len(keys), dtype=np.uint64)
    at = (sliding_min(keys, length - gram + 1) & LOW_32).astype(np.int64)
    lengths = np.diff(doc_starts)
    long_enough = lengths >= length
    begins, stops = doc_starts[:-1][long_enough], doc_starts[1:][long_enough] - length + 1
    new = np.zeros(n + 1, bool)
    new[1 : len(at)] = at[1:] != at[:-1]
    valid = np.zeros(n + 2, np.int8)
    valid[begins] += 1
    valid[stops] -= 1
    new[begins] = True
    inside = np.cumsum(valid[: n + 1], dtype=np.int8).astype(bool)
    starts = np.flatnonzero(new & inside)
    doc = np.searchsorted(doc_starts, starts, side="right") - 1
    ends = np.minimum(np.append(starts[1:], n), doc_starts[doc + 1] - length + 1)
    spelled = ends - 1 + length
    anchors = hasher.spans(at[starts], at[starts] + gram)
    return Paths(doc, starts - doc_starts[doc], ends - starts, at[starts] - starts, anchors, hasher.spans(starts, spelled))


def covered(doc_length: int, starts: np.ndarray, stops: np.ndarray, length: int) -> Iterator[tuple[int, int]]:
    """Merge ranges of windows [start, stop) into maximal runs of covered symbols [from, to)."""
    if not len(starts):
        return
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(stops[order] - 1 + length)
    breaks = np.flatnonzero(starts[1:] > ends[:-1]) + 1
    for a, b in zip(starts[np.append(0, breaks)], ends[np.append(breaks - 1, len(ends) - 1)], strict=True):
        yield int(a), min(int(b), doc_length)
