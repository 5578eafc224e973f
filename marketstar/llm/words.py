"""Hashed words of Arrow text columns, computed on the UTF-8 bytes with numpy.

Texts are worked on in slices of about a megabyte, cut between words, so memory stays flat
for long batches and for very long texts alike.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Everything in ASCII but digits and lower-case letters; apply to lower-cased bytes.
NOT_ALPHANUMERIC = np.zeros(256, bool)
NOT_ALPHANUMERIC[[*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first `n` powers of the hash base and of its inverse, modulo 2^64."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _INVERSE)):
            p = np.full(n, base, np.uint64)
            p[0] = 1
            _powers[i] = np.multiply.accumulate(p)
    return _powers[0], _powers[1]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finaliser of SplitMix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows end to end, and each row's bounds in them; null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def _cuts(breaks: np.ndarray, n: int):
    """Slice ends: the last break within each stretch of SLICE bytes, else the next one."""
    at = 0
    while at < n:
        k = np.searchsorted(breaks, at + SLICE, side="right") - 1
        end = int(breaks[k]) if k >= 0 and breaks[k] > at else int(breaks[min(k + 1, len(breaks) - 1)])
        yield at, end
        at = end


def hashed_words(column: pa.Array, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the lower-cased (A-Z) words of all rows in order, and each row's
    bounds in them. Words are runs of bytes that are no separators; separators are ASCII."""
    data, bounds = text_bytes(column)
    n = len(data)
    hashes, starts = [], []
    if n:
        # A slice may end at a row's end or before a separator.
        breaks = np.union1d(np.flatnonzero(separators[LOWER[data]]), bounds[1:])
        for a, b in _cuts(breaks, n):
            part = LOWER[data[a:b]]
            inside = np.zeros(b - a + 2, bool)
            inside[1:-1] = ~separators[part]
            edge = np.zeros(b - a + 1, bool)
            own = bounds[np.searchsorted(bounds, a):np.searchsorted(bounds, b, side="right")] - a
            edge[own] = True
            first = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
            last = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
            up, down = powers(b - a + 1)
            sums = np.zeros(b - a + 1, np.uint64)
            np.cumsum((part.astype(np.uint64) + np.uint64(1)) * up[:b - a], out=sums[1:])
            hashes.append(mixed((sums[last] - sums[first]) * down[first]))
            starts.append(first + a)
    words = np.concatenate(hashes) if hashes else np.empty(0, np.uint64)
    where = np.concatenate(starts) if starts else np.empty(0, np.int64)
    return words, np.searchsorted(where, bounds)


def pieces(batches, column: int, size: int = 8 << 20):
    """The batches again, in pieces of about `size` bytes of text and at least one row."""
    for batch in batches:
        _, bounds = text_bytes(batch.column(column))
        at = 0
        while at < len(batch):
            end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, side="right")) - 1)
            yield batch.slice(at, end - at)
            at = end
