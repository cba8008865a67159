"""MinHash signatures of word shingles, in numpy."""

from __future__ import annotations

import numpy as np

from posledger.llm.words import Words


def permutations(n: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Odd multipliers and offsets of ``n`` universal hash functions on 64-bit numbers."""
    draw = np.random.default_rng(seed).integers(0, 2**64, (2, n), np.uint64)
    return draw[0] | np.uint64(1), draw[1]


def shingles(texts: list[str | None], size: int, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of ``size`` words, and where each text's begin (one more entry than texts).

    A text with fewer words has one shingle, all its words; one without words has none.
    """
    words = Words(texts, lower)
    first, count = words.first[:-1], np.diff(words.first)
    shingle_count = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    bounds = np.r_[0, np.cumsum(shingle_count)]
    starts = np.repeat(first - bounds[:-1], shingle_count) + np.arange(bounds[-1])
    return words.runs().of(starts, starts + np.repeat(np.minimum(count, size), shingle_count)), bounds


def signatures(hashes: np.ndarray, bounds: np.ndarray, functions: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The smallest value of each hash function over each text's shingles; all ones where there are none."""
    out = np.full((len(bounds) - 1, len(functions[0])), 2**64 - 1, np.uint64)
    filled = np.flatnonzero(np.diff(bounds))
    if len(filled):
        starts = bounds[filled]
        for i, (multiplier, offset) in enumerate(zip(*functions, strict=True)):
            out[filled, i] = np.minimum.reduceat(hashes * multiplier + offset, starts)
    return out
