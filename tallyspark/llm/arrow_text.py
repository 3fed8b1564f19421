"""Texts in Arrow batches: bounded slices and vectorised word hashes.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Hashes are 64-bit and agree on every machine.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that one slice holds at most, unless a single text is longer. Arrays over its bytes and words take about a hundred times as much.
SLICE_BYTES = 1 << 19

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Space and ASCII punctuation: what lies between words if only letters, digits and other scripts' signs count.
_BETWEEN = np.array([_SPACE[b] or (b < 128 and not chr(b).isalnum()) for b in range(256)])
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_VALUES = np.random.Generator(np.random.PCG64(11)).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWERED = _VALUES[[b + 32 if 65 <= b <= 90 else b for b in range(256)]]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all their bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_powers = {}


def _power_table(n: int, base: np.uint64) -> np.ndarray:
    if len(_powers.get(int(base), ())) < n:
        table = np.full(n + 1024, base, np.uint64)
        table[0] = 1
        _powers[int(base)] = np.multiply.accumulate(table)
    return _powers[int(base)][:n]


@dataclass
class Words:
    """The words of some texts: ``first[i]:first[i + 1]`` are those of text i."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of each word; with ``lower``, A-Z count as a-z."""
        values, out = (_LOWERED if lower else _VALUES), np.empty(len(self.starts), np.uint64)
        at = 0
        while at < len(out):
            origin = int(self.starts[at])
            to = max(at + 1, int(np.searchsorted(self.ends, origin + SLICE_BYTES, "right")))
            s, e = self.starts[at:to] - origin, self.ends[at:to] - origin
            n = int(e[-1])
            sums = np.zeros(n + 1, np.uint64)
            np.cumsum(values[self.data[origin : origin + n]] * _power_table(n, _BASE), out=sums[1:])
            out[at:to] = (sums[e] - sums[s]) * _power_table(n, _INVERSE)[s]
            at = to
        return mix(out)

    def texts(self) -> np.ndarray:
        """The number of the text that each word is in."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def binary_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts together and the offsets of each; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None and offsets[-1] > offsets[0] else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def find_words(texts: pa.Array, plain: bool = False) -> Words:
    """The words of each text, in order; ``plain`` ones end at ASCII punctuation too."""
    data, offsets = binary_view(texts)
    word = ~(_BETWEEN if plain else _SPACE)[data]
    inner = offsets[:-1][np.diff(offsets) > 0]
    starts, ends = word.copy(), word.copy()
    starts[1:] &= ~word[:-1]
    ends[:-1] &= ~word[1:]
    starts[inner] = word[inner]
    last = offsets[1:][np.diff(offsets) > 0] - 1
    ends[last] = word[last]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def shingles(words: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``size`` words within a text, and each one's first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * _BASE + hashes[k : k + n]
    left = np.repeat(words.first[1:], np.diff(words.first))[:n] - np.arange(n)
    at = np.flatnonzero(left >= size)
    return mix(out[at]), at


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of ``column``, or one longer text."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < len(sizes):
            before = sizes[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(sizes, before + limit, "right")))
            yield batch.slice(at, to - at)
            at = to


def mapped(column: str, make: Callable[[pa.RecordBatch], pa.RecordBatch]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` that applies ``make`` to each slice."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, column):
            yield make(part)

    return run
