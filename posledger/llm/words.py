"""Words of many texts at once, with hashes of any run of them, in flat numpy arrays.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return. Hashes are polynomials modulo 2**64: prefix sums give the hash of
any range in constant time, and a final mix spreads the bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BYTE_BASE, WORD_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers_of(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``n`` powers of an odd number and of its inverse."""
    if base not in _powers or len(_powers[base][0]) < n:
        size = max(n, 1 << 16)
        _powers[base] = tuple(np.cumprod(np.r_[np.uint64(1), np.full(size, b, np.uint64)], dtype=np.uint64)
                              for b in (base, pow(base, -1, 2**64)))
    return _powers[base]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers in which every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class RangeHashes:
    """Hashes of ranges of a sequence; equal ranges have equal hashes wherever they start."""

    def __init__(self, values: np.ndarray, base: int):
        powers, self.inverse = _powers_of(base, len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[:len(values)], dtype=np.uint64, out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start] + (end - start).astype(np.uint64))


class Words:
    """The words of ``texts`` (None counts as empty): text ``i`` has words ``first[i]`` to ``first[i + 1]``."""

    def __init__(self, texts: list[str | None], lower: bool = False):
        parts = [t.encode() if t else b"" for t in texts]
        data = np.frombuffer(b"\n".join([b"", *parts, b""]), np.uint8)
        blank = (data == 32) | ((data >= 9) & (data <= 13))
        edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
        self.starts, self.ends = edges[::2], edges[1::2]
        offsets = np.cumsum([1, *[len(p) + 1 for p in parts]])
        self.first = np.searchsorted(self.starts, offsets)
        if lower:
            data = np.where((data >= 65) & (data <= 90), data + 32, data)
        self.data = data

    def hashes(self) -> np.ndarray:
        return RangeHashes(self.data.astype(np.uint64) + np.uint64(1), BYTE_BASE).of(self.starts, self.ends)

    def runs(self) -> RangeHashes:
        """Hashes of runs of words, by word numbers."""
        return RangeHashes(self.hashes(), WORD_BASE)


def lists(groups: np.ndarray, n: int, **columns: np.ndarray) -> pa.ListArray:
    """A list of structs per group 0 to n - 1, from columns in the order of ``groups``."""
    offsets = np.searchsorted(groups, np.arange(n + 1)).astype(np.int32)
    values = pa.StructArray.from_arrays([pa.array(c) for c in columns.values()], names=list(columns))
    return pa.ListArray.from_arrays(pa.array(offsets), values)
