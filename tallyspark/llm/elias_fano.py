"""Elias-Fano lists: rising integers in near-minimal space with direct access to each.

Every value's low bits are stored as they are. The high bits are a bit vector in which the i-th set bit
stands at the high part of value i plus i. A small table of set bits per block finds the i-th one.
"""

from __future__ import annotations

import struct

import numpy as np

_HEAD = struct.Struct("<QQB")
_BLOCK = 64  # bytes of the bit vector for each entry of the rank table


def pack(values: np.ndarray) -> bytes:
    """Encode non-negative integers that never fall."""
    values = np.asarray(values, np.uint64)
    n, top = len(values), int(values[-1]) if len(values) else 0
    low = max(0, (top // n).bit_length() - 1) if n else 0
    high = (values >> np.uint64(low)).astype(np.int64) + np.arange(n)
    bits = np.zeros((int(high[-1]) + 1 if n else 0), np.uint8)
    bits[high] = 1
    lows = (values[:, None] >> np.arange(low, dtype=np.uint64) & np.uint64(1)).astype(np.uint8)
    return _HEAD.pack(n, len(bits), low) + np.packbits(bits, bitorder="little").tobytes() + np.packbits(lows.ravel(), bitorder="little").tobytes()


class Boundaries:
    """Read access to a packed list."""

    def __init__(self, packed: bytes):
        self.n, length, self.low = _HEAD.unpack_from(packed)
        split = _HEAD.size + (length + 7) // 8
        self.high = np.frombuffer(packed, np.uint8, split - _HEAD.size, _HEAD.size)
        self.lows = np.frombuffer(packed, np.uint8, offset=split)
        counts = np.bitwise_count(np.pad(self.high, (0, -len(self.high) % _BLOCK))).reshape(-1, _BLOCK).sum(1)
        self.before = np.concatenate([[0], np.cumsum(counts)]).astype(np.uint32)

    def __len__(self) -> int:
        return self.n

    def _low_bits(self, i: np.ndarray) -> np.ndarray:
        at = np.asarray(i)[:, None] * self.low + np.arange(self.low)
        return ((self.lows[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(np.int64) << np.arange(self.low)).sum(1)

    def select(self, i: int) -> int:
        """Value ``i``, from one block of the bit vector."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        block = int(np.searchsorted(self.before, i, "right")) - 1
        bits = np.unpackbits(self.high[block * _BLOCK : (block + 1) * _BLOCK], bitorder="little")
        at = block * _BLOCK * 8 + int(np.flatnonzero(bits)[i - int(self.before[block])])
        return (at - i << self.low) + int(self._low_bits(np.array([i]))[0])

    def values(self) -> np.ndarray:
        """All values."""
        high = np.flatnonzero(np.unpackbits(self.high, bitorder="little")) - np.arange(self.n)
        return (high << self.low) + self._low_bits(np.arange(self.n))
