"""A small causal self-attention model over subword ids, trained and run in numpy.

The model reads the ids of the pieces before each piece and gives the probability of its id.
Ids are numbered by frequency, and every one has an embedding of its own: the sum of one row
for the high and one for the low digit of its number, so there are few parameters. The next id
is found by a binary tree over all ids. Attention decides its first LEVELS branchings, which
leave 1 in 2**LEVELS of all occurrences; from there on, counts over the whole corpus do.

Texts are cut into blocks of BLOCK pieces. A block attends to itself, causally, and to the
whole block before it, so windows overlap, every piece is scored once, and a text's score
does not depend on what it is batched with.

All parameters fit into one small array, so models fitted to parts of a corpus can be averaged.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

BLOCK, WIDTH, LEVELS, DIGIT = 8, 16, 6, 256
BRANCHES = 2**LEVELS
MOST = np.float32(80)
#: Distance of each context position, in both blocks, from each position of the block.
DISTANCE = BLOCK + np.arange(BLOCK)[:, None] - np.arange(2 * BLOCK)[None, :]
#: The branchings on the way to each branch, and which way it goes there.
LEVEL = np.arange(LEVELS)
NODES = (1 << LEVEL) + (np.arange(BRANCHES)[:, None] >> (LEVELS - LEVEL))
TURNS = (np.arange(BRANCHES)[:, None] >> (LEVELS - 1 - LEVEL) & 1).astype(np.float32)


class Blocks(NamedTuple):
    """Texts' pieces in blocks: what stands before each, the piece, whether it counts, and whether a text starts."""
    before: np.ndarray
    piece: np.ndarray
    counts: np.ndarray
    first: np.ndarray
    text: np.ndarray


def in_blocks(pieces: np.ndarray, sizes: np.ndarray, end: int) -> Blocks:
    """Texts of ``sizes`` pieces each, followed by ``end``, which also stands before their first piece."""
    lengths = sizes + 1
    blocks = -(-lengths // BLOCK)
    starts = np.cumsum([0, *blocks[:-1]]) * BLOCK
    total = int(blocks.sum()) * BLOCK
    piece, before, counts = np.full(total, end, np.int32), np.full(total, end, np.int32), np.zeros(total, bool)
    counts[np.repeat(starts - np.cumsum([0, *lengths[:-1]]), lengths) + np.arange(lengths.sum())] = True
    ends = starts + sizes
    counts[ends] = False
    piece[counts] = pieces
    counts[ends] = True
    before[1:] = piece[:-1]
    before[starts] = end
    first = np.zeros(total // BLOCK, bool)
    first[starts // BLOCK] = True
    shape = (-1, BLOCK)
    return Blocks(before.reshape(shape), piece.reshape(shape), counts.reshape(shape), first, np.repeat(np.arange(len(sizes)), blocks))


def branches_of(counts: np.ndarray, starts_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The branch of the tree that each piece is on, and the log10 of its share of it, from counts over the corpus.

    Branches hold equal shares of all occurrences. One is added to every count.
    """
    weight = counts + 1.0
    order = np.lexsort((-weight, starts_word))
    middle = np.cumsum(weight[order]) - weight[order] / 2
    branches = np.empty(len(counts), np.int32)
    branches[order] = np.minimum((middle / weight.sum() * BRANCHES).astype(np.int32), BRANCHES - 1)
    return branches, np.log10(weight / np.bincount(branches, weight, BRANCHES)[branches])


def sums_by(keys: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """The sum of the rows of each key below ``n``."""
    width = rows.shape[1]
    return np.bincount((keys[:, None] * width + np.arange(width)).ravel(), rows.ravel(), n * width).reshape(n, width).astype(np.float32)


class Attention:
    """Parameters for ``size`` pieces, the forward pass and its gradients."""

    def __init__(self, size: int, seed: int = 1):
        draw = np.random.default_rng(seed)
        self.size = size
        shapes = {"high": (size // DIGIT + 1, WIDTH), "low": (DIGIT, WIDTH), "project": (WIDTH, 3 * WIDTH),
                  "distance": (2 * BLOCK,), "out": (2 * WIDTH, BRANCHES), "bias": (BRANCHES,)}
        self.weights = {k: draw.normal(0, 0.3, s).astype(np.float32) for k, s in shapes.items()}

    def flat(self) -> np.ndarray:
        """All parameters in one array."""
        return np.concatenate([w.ravel() for w in self.weights.values()])

    def take(self, flat: np.ndarray) -> None:
        """Sets the parameters from an array as ``flat`` returns it."""
        ends = np.cumsum([w.size for w in self.weights.values()])
        for (k, w), part in zip(self.weights.items(), np.split(flat, ends[:-1]), strict=True):
            self.weights[k] = part.reshape(w.shape).astype(np.float32)

    def embedded(self, pieces: np.ndarray) -> np.ndarray:
        return self.weights["high"][pieces // DIGIT] + self.weights["low"][pieces % DIGIT]

    def _attend(self, projected: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
        """Queries, keys and values with the block before, the attention paid, and what it sees."""
        query, own = projected[:, :, :WIDTH], projected[:, :, WIDTH:]
        context = np.empty((len(own), 2 * BLOCK, 2 * WIDTH), np.float32)
        context[:, BLOCK:], context[1:, :BLOCK], context[:1, :BLOCK] = own, own[:-1], 0
        key, value = context[:, :, :WIDTH], context[:, :, WIDTH:]
        attended = query @ key.transpose(0, 2, 1)
        attended += self.weights["distance"][np.maximum(DISTANCE, 0)]
        np.clip(attended, -MOST, MOST, out=attended)  # keeps exponentials finite and above zero
        np.exp(attended, out=attended)
        attended *= DISTANCE >= 0
        attended[first, :, :BLOCK] = 0
        attended /= (attended.reshape(-1, 2 * BLOCK) @ np.ones(2 * BLOCK, np.float32)).reshape(len(own), BLOCK, 1)
        return query, key, value, attended, attended @ value

    def log10(self, before: np.ndarray, branches: np.ndarray, first: np.ndarray, projections: np.ndarray) -> np.ndarray:
        """log10 probability of each target's branch. ``projections`` are those of all pieces."""
        seen = self._attend(projections[before], first)[-1]
        z = self._turns(np.concatenate([seen, self.embedded(before)], axis=2).reshape(-1, 2 * WIDTH), branches.ravel())
        z *= 1 - 2 * TURNS[branches.ravel()]
        # log(1 + exp(z)) of all levels, with one logarithm for their product.
        logs = np.log((1 + np.exp(-np.abs(z))).prod(axis=1)) + np.maximum(z, 0).sum(axis=1)
        return -logs.reshape(before.shape) / np.log(10)

    def projections(self) -> np.ndarray:
        return self.embedded(np.arange(self.size)) @ self.weights["project"]

    def _turns(self, hidden: np.ndarray, branches: np.ndarray) -> np.ndarray:
        """The log odds of turning right at each branching on the way to a branch."""
        nodes = NODES[branches]
        at = nodes + (np.arange(len(hidden)) * BRANCHES)[:, None]
        return (hidden @ self.weights["out"]).ravel()[at] + self.weights["bias"][nodes]

    def gradients(self, before: np.ndarray, branches: np.ndarray, first: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
        w, branches = self.weights, branches.ravel()
        x = self.embedded(before).reshape(-1, WIDTH)
        query, key, value, attended, seen = self._attend((x @ w["project"]).reshape(*before.shape, 3 * WIDTH), first)
        hidden = np.concatenate([seen.reshape(-1, WIDTH), x], axis=1)
        error = (1 + np.tanh(self._turns(hidden, branches) / 2)) / 2 - TURNS[branches]
        error *= (counts.ravel() / np.float32(max(1, counts.sum())))[:, None]
        spread = np.zeros((len(x), BRANCHES), np.float32)
        spread.ravel()[NODES[branches] + (np.arange(len(x)) * BRANCHES)[:, None]] = error
        grads = {"bias": np.ones(len(x), np.float32) @ spread, "out": hidden.T @ spread}
        d_hidden = spread @ w["out"].T
        d_seen = np.ascontiguousarray(d_hidden[:, :WIDTH]).reshape(seen.shape)
        d_scores = d_seen @ value.transpose(0, 2, 1)
        d_scores -= (d_seen * seen).sum(axis=2, keepdims=True)
        d_scores *= attended
        grads["distance"] = np.bincount(np.maximum(DISTANCE, 0).ravel(), d_scores.sum(axis=0).ravel(), 2 * BLOCK).astype(np.float32)
        d_context = np.concatenate([d_scores.transpose(0, 2, 1) @ query, attended.transpose(0, 2, 1) @ d_seen], axis=2)
        own = d_context[:, BLOCK:]
        own[:-1] += d_context[1:, :BLOCK]
        d_projected = np.concatenate([d_scores @ key, own], axis=2).reshape(-1, 3 * WIDTH)
        grads["project"] = x.T @ d_projected
        d_x = d_hidden[:, WIDTH:] + d_projected @ w["project"].T
        grads["high"] = sums_by(before.ravel() // DIGIT, d_x, len(w["high"]))
        grads["low"] = sums_by(before.ravel() % DIGIT, d_x, DIGIT)
        return grads


def in_parts(blocks: Blocks, size: int = 256) -> Iterator[Blocks]:
    """All blocks, in order, in parts of about ``size``. The first of a part doesn't look back."""
    bounds = np.linspace(0, len(blocks.first), max(1, round(len(blocks.first) / size)) + 1).astype(int)
    for start, end in pairwise(bounds.tolist()):
        part = Blocks(*[x[start:end] for x in blocks])
        yield part._replace(first=np.r_[True, part.first[1:]])


def train(model: Attention, parts: Iterable[Blocks], branches: np.ndarray, rate: float) -> int:
    """Fits ``model`` to all parts with Adam, a step for each; returns the number of blocks."""
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in model.weights.items()}
    n = 0
    for step, part in enumerate(parts, 1):
        n += len(part.first)
        now = rate * min(1.0, step / 20)
        for k, g in model.gradients(part.before, branches[part.piece], part.first, part.counts).items():
            mean, square = moments[k]
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            model.weights[k] -= (now * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    return n
