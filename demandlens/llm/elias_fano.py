"""Elias-Fano coding of a non-decreasing sequence of numbers.

Each number is cut into high and low bits. The low bits are stored as they
are; the high bits in unary, as one set bit per number after as many zero bits
as the high part has grown. That takes about ``2 + log2(limit / n)`` bits per
number. Counts of the set bits before every 4,096th bit find the i-th set bit,
and so the i-th number, without unpacking the rest.
"""

from __future__ import annotations

import struct

import numpy as np

_BITS_PER_COUNT = 4096
_HEADER = struct.Struct("<QQB7x")


def encode(values: np.ndarray) -> bytes:
    """Code a non-decreasing array of non-negative integers."""
    values = np.asarray(values, np.uint64)
    n = len(values)
    limit = int(values[-1]) + 1 if n else 1
    low_bits = max(0, (limit // max(n, 1)).bit_length() - 1)
    low = (values[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
    high = np.zeros(n + (limit >> low_bits) + 1, np.uint8)
    high[(values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)] = 1
    counts = np.add.reduceat(high, np.arange(0, len(high), _BITS_PER_COUNT), dtype=np.uint32)
    before = (np.cumsum(counts) - counts).astype("<u4")
    return _HEADER.pack(n, len(high), low_bits) + before.tobytes() + np.packbits(high).tobytes() + np.packbits(low.astype(np.uint8)).tobytes()


class EliasFano:
    """A coded sequence; ``sequence[i]`` reads one number, ``all()`` every one."""

    def __init__(self, data: bytes) -> None:
        self._n, high_bits, self._low_bits = _HEADER.unpack_from(data)
        raw = np.frombuffer(data, np.uint8, offset=_HEADER.size)
        counts = 4 * -(-high_bits // _BITS_PER_COUNT)
        self._before = raw[:counts].view("<u4")
        self._high = raw[counts : counts + -(-high_bits // 8)]
        self._low = raw[counts + len(self._high) :]

    def __len__(self) -> int:
        return self._n

    def _low_part(self, i: int) -> int:
        first = i * self._low_bits
        bits = np.unpackbits(self._low[first // 8 : -(-(first + self._low_bits) // 8)])[first % 8 :][: self._low_bits]
        return sum(int(bit) << at for at, bit in enumerate(bits))

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < self._n:
            raise IndexError(i)
        block = int(np.searchsorted(self._before, i, side="right")) - 1
        bits = np.unpackbits(self._high[block * _BITS_PER_COUNT // 8 : (block + 1) * _BITS_PER_COUNT // 8])
        place = block * _BITS_PER_COUNT + int(np.flatnonzero(bits)[i - int(self._before[block])])
        return ((place - i) << self._low_bits) | self._low_part(i)

    def all(self) -> np.ndarray:
        high = np.flatnonzero(np.unpackbits(self._high)) - np.arange(self._n)
        low = np.unpackbits(self._low)[: self._n * self._low_bits].reshape(self._n, self._low_bits)
        return (high << self._low_bits) + (low.astype(np.int64) << np.arange(self._low_bits)).sum(axis=1)
