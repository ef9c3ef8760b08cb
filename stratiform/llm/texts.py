"""Whole texts as flat NumPy arrays: words, hashes and slices of bounded size.

Operators that look at every word use these helpers inside Arrow functions. A column of texts
is handled in slices of a few megabytes, so a task's memory does not depend on the batch that
Spark hands over; a single longer text makes a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64-bit values (a bijection)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass
class Slice:
    """Consecutive texts: UTF-8 bytes back to back; text i is `data[bounds[i]:bounds[i + 1]]`."""

    data: np.ndarray
    bounds: np.ndarray

    @property
    def size(self) -> int:
        return len(self.bounds) - 1


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a string column into slices of at most `limit` bytes or one text; null is empty."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.fill_null("").cast(pa.large_binary())
    if not len(texts):
        return
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, "right")) - 1)
        yield Slice(data[bounds[at]:bounds[to]], bounds[at:to + 1] - bounds[at])
        at = to


@dataclass
class Words:
    """The words of a slice: byte ranges, 64-bit hashes and, per text, where its words begin."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


@lru_cache(maxsize=4)
def _byte_codes(lower: bool) -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    if lower:
        codes[65:91] += np.uint64(32)
    return mix((codes + np.uint64(1)) * _STEP)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    base = 0xD1342543DE82EF95
    up, down = np.full(size, base, np.uint64), np.full(size, pow(base, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of every byte range, equal for equal bytes wherever they stand.

    `lower` treats A-Z as a-z. A polynomial hash over prefix sums: the cost does not depend on
    how many ranges there are or how they overlap.
    """
    size = 1 << max(21, int(len(data)).bit_length())
    up, down = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_codes(lower)[data] * up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64) * _STEP)


def words(part: Slice, word_bytes: np.ndarray, lower: bool = True) -> Words:
    """Maximal runs of bytes for which `word_bytes` (256 flags) holds; none spans two texts."""
    inside = np.zeros(len(part.data) + 2, bool)
    inside[1:-1] = word_bytes[part.data]
    now, before, after = inside[1:-1], inside[:-2].copy(), inside[2:].copy()
    edges = part.bounds[1:-1]
    before[edges[edges < len(before)]] = False
    after[edges[edges > 0] - 1] = False
    starts, ends = np.flatnonzero(now & ~before), np.flatnonzero(now & ~after) + 1
    return Words(starts, ends, range_hashes(part.data, starts, ends, lower), np.searchsorted(starts, part.bounds))


#: Words are whatever stands between ASCII white space.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False

#: Words are runs of ASCII letters, digits and any character beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


def shingle_sets(found: Words, n: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its n-word shingles.

    A text of fewer words has one shingle, its whole word sequence; one without words has none.
    """
    codes = found.hashes
    full = max(0, len(codes) - n + 1)
    rolled = np.zeros(full, np.uint64)
    for k in range(n):
        rolled = rolled * _STEP + codes[k:k + full]
    rolled = mix(rolled)
    out = []
    for at, to in zip(found.bounds[:-1].tolist(), found.bounds[1:].tolist(), strict=True):
        if to - at >= n:
            out.append(np.unique(rolled[at:to - n + 1]))
        elif to > at:
            short = np.zeros(1, np.uint64)
            for code in codes[at:to]:
                short = short * _STEP + code
            out.append(mix(short + np.uint64(to - at)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
