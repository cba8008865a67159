"""Finding benchmark passages in documents, exact or with a few edits.

By the q-gram lemma, a passage of n characters that is reached with e edits still shares
n + 1 - Q * (e + 1) of its character Q-grams, and they lie on diagonals (position in the text
less position in the passage) at most e apart. So the shared Q-grams of a text are counted
per passage in diagonal bands of twice the edit budget that overlap by half; bands that
reach the bound are verified by an alignment that only looks at the band.

Texts are compared in lower case with single spaces. An edit budget is EDITS of a passage's
length. Passages under SHORTEST characters have too few Q-grams for edits; they count where
they stand word for word, between blanks or the ends of the text. NULL and blank ones count nowhere. The index
of Q-grams goes to every task, in blocks of about BLOCK characters of passages, one at a time;
each block takes one pass over the documents.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from posledger.llm.batches import map_texts
from posledger.llm.storage import stored

Q = 14
EDITS = 0.05
SHORTEST = 2 * Q
BLOCK = 20_000_000
FILTER_BITS = 20
#: Characters searched at once, so that they stay in the processor's cache.
PART = 100_000
LEAKS = T.ArrayType(T.StructType([T.StructField("item_id", T.LongType()), T.StructField("start", T.IntegerType()),
                                  T.StructField("end", T.IntegerType()), T.StructField("edits", T.IntegerType())]))


def normal(text: str) -> str:
    return " ".join(text.lower().split())


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _grams(codes: np.ndarray) -> np.ndarray:
    """A 32-bit hash of the Q characters from each position on, built from runs of 2, 4 and 8."""
    if len(codes) < Q:
        return np.zeros(0, np.uint32)
    size, runs = 1, codes
    for factor in (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F):
        step = min(size, Q - size)
        runs = runs[:-step] * np.uint32(factor) + runs[step:]
        size += step
    return (runs ^ (runs >> np.uint32(15))) * np.uint32(0x9E3779B1)


def band_edits(passage: np.ndarray, text: np.ndarray, budget: int) -> tuple[int, int, int]:
    """Fewest edits that turn ``passage`` into a part of ``text``, and where that part lies.

    ``text`` starts up to 2 * ``budget`` characters before the part; only alignments within
    3 * ``budget`` diagonals from its start are looked at. Row ``i`` holds, per diagonal, the
    edits for the first ``i`` characters of the passage and the start of the part.
    """
    width = 3 * budget + 1
    diagonals = np.arange(width)
    padded = np.full(len(passage) + width + 1, 2**32 - 1, np.uint32)
    padded[:min(len(text), len(padded))] = text[:len(padded)]
    far = len(passage) + len(text) + 1
    edits, starts = np.where(diagonals <= len(text), 0, far), diagonals.copy()
    for i, char in enumerate(passage):
        changed = edits + (padded[i:i + width] != char)
        dropped = np.r_[edits[1:] + 1, far]  # the passage's character is missing in the text
        use = dropped < changed
        best = np.where(use, dropped, changed)
        start = np.where(use, np.r_[starts[1:], 0], starts)
        # Characters that only the text has: the best of all diagonals to the left, one edit each.
        reached = np.minimum.accumulate((best - diagonals) * width + diagonals)
        source = reached % width
        edits, starts = best[source] + diagonals - source, start[source]
    ends = diagonals + len(passage)
    edits = np.where(ends <= len(text), edits, far)
    at = int(np.argmin(edits))
    return int(edits[at]), int(starts[at]), int(ends[at])


class Index:
    """Q-grams of a block of passages, sorted by hash, behind a bitmap of fixed size."""

    def __init__(self, items: list[tuple[int, str]]):
        items = [(i, normal(t)) for i, t in items]
        self.items = [(i, _codes(t)) for i, t in items if len(t) >= SHORTEST]
        self.short = ahocorasick.Automaton()
        for i, t in items:
            if 0 < len(t) < SHORTEST:
                word = f" {t} "
                self.short.add_word(word, [*self.short.get(word, []), (i, len(t))])
        self.short.make_automaton()
        # With more edits the lemma's bound would be no bound.
        self.budget = np.array([min(int(EDITS * len(c)), (len(c) - Q) // Q) for _, c in self.items], np.int64)
        self.least = np.array([len(c) + 1 - Q for _, c in self.items], np.int64) - Q * self.budget
        grams = [_grams(c) for _, c in self.items]
        hashes = np.concatenate([*grams, np.zeros(0, np.uint32)])
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.at = np.concatenate([*[np.arange(len(g)) for g in grams], np.zeros(0, np.int64)])[order]
        self.known = np.zeros(1 << FILTER_BITS, bool)
        self.known[self.hashes >> np.uint32(32 - FILTER_BITS)] = True

    def find(self, texts: list[str | None]) -> list[list[dict]]:
        found: list[list[dict]] = [[] for _ in texts]
        texts = [normal(t) if t else "" for t in texts]
        if len(self.short):
            for places, text in zip(found, texts, strict=True):
                places += [{"item_id": item_id, "start": end - 1 - length, "end": end - 1, "edits": 0}
                           for end, items in self.short.iter(f" {text} ") for item_id, length in items]
        codes = [_codes(t) for t in texts]
        apart = np.full(1, 2**32 - 1, np.uint32)
        flat = np.concatenate([x for c in codes for x in (c, apart)])
        starts = np.cumsum([0, *[len(c) + 1 for c in codes]])
        hits, grams = [np.zeros(0, np.int64)], [np.zeros(0, np.uint32)]
        for first in range(0, len(flat), PART):
            part = _grams(flat[first:first + PART + Q - 1])
            at = np.flatnonzero(self.known[part >> np.uint32(32 - FILTER_BITS)])
            hits.append(at + first)
            grams.append(part[at])
        hits, grams = np.concatenate(hits), np.concatenate(grams)
        low, high = (np.searchsorted(self.hashes, grams, side) for side in ("left", "right"))
        times = high - low
        place = np.repeat(hits, times)
        entry = np.repeat(low - np.r_[0, np.cumsum(times)[:-1]], times) + np.arange(len(place)) if len(hits) else place
        item = self.item[entry]
        text = np.searchsorted(starts, place, "right") - 1
        diagonal = place - self.at[entry]
        half = np.maximum(1, self.budget)[item]
        # A Q-gram counts in the two bands that hold its diagonal.
        band = np.concatenate([diagonal // half, diagonal // half - 1])
        keys = np.stack([np.tile(text, 2), np.tile(item, 2), band], axis=1)
        if len(keys):
            order = np.lexsort(keys.T[::-1])
            keys = keys[order]
            new = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
            counts = np.diff(np.r_[new, len(keys)])
            for (t, i, b), n in zip(keys[new].tolist(), counts.tolist(), strict=True):
                if n >= self.least[i]:
                    self._verify(found[t], codes[t], i, b * max(1, int(self.budget[i])) - int(starts[t]))
        return found

    def _verify(self, found: list[dict], text: np.ndarray, i: int, diagonal: int) -> None:
        item_id, passage = self.items[i]
        budget = int(self.budget[i])
        first = max(0, diagonal - budget)
        part = text[first:diagonal + len(passage) + 3 * budget + 2]
        others = [f for f in found if f["item_id"] == item_id]
        if any(abs(f["start"] - diagonal) <= 3 * max(1, budget) for f in others):
            return  # the neighbouring band has it
        at = part.tobytes().find(passage.tobytes())
        if at >= 0 and at % 4 == 0:
            edits, start, end = 0, at // 4, at // 4 + len(passage)
        else:
            edits, start, end = band_edits(passage, part, max(1, budget) * 2)
        start, end = first + start, first + end
        if edits <= budget and not any(f["start"] < end and start < f["end"] for f in others):
            found.append({"item_id": item_id, "start": start, "end": end, "edits": edits})


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with ``leaks``: passages of ``benchmark`` (``item_id``, ``text``) found in each whole text.

    Each leak has the item, its place in the text in lower case with single spaces, and the
    number of edits. NULL and empty texts have none.
    """
    items = benchmark.where(F.length("text") > 0).select("item_id", "text")
    spread = items.select(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0] // BLOCK + 1
    blocks = [items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(spread)) == b) for b in range(spread)]
    leaks = []
    for number, block in enumerate(blocks):
        rows = sorted({(r.item_id, r.text) for r in block.collect()}, key=str)
        shared = docs.sparkSession.sparkContext.broadcast(rows)
        docs = map_texts(docs, [T.StructField(f"leaks_{number}", LEAKS)], ["text"],
                         lambda shared=shared: (lambda index: lambda texts: [index.find(texts)])(Index(shared.value)))
        leaks.append(f"leaks_{number}")
        if number + 1 < spread:
            docs = stored(docs, "leaks")  # so no task holds two blocks
    return docs.withColumn("leaks", F.concat(*leaks)).drop(*leaks)


def leak_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per benchmark passage found in a document; clean documents have none."""
    return find_leaks(docs.select("doc_id", "text"), benchmark).select("doc_id", F.inline("leaks"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with all their columns, that hold no benchmark passage."""
    return find_leaks(docs, benchmark).where(F.size("leaks") == 0).drop("leaks")
