"""Removing passages that occur more than once in the corpus, found by seeds and extension.

Seeds: of all runs of ``SEED`` words in a window, the one with the smallest hash is its
anchor. Two equal windows have the same anchor at the same place, so every repeated
window is found through a shared anchor, while only about one run in fourteen is one.

Extension: an anchor is extended both ways to its context, the union of all windows
around it. Occurrences with equal contexts repeat as a whole. Where contexts of one
anchor differ, how far they agree is settled per window: each distinct context hands out
the hashes of its windows, and those met twice are repeats. This gives the result of
extending every pair of occurrences without ever pairing them, so a passage in millions
of documents costs one row per occurrence.

Overlapping repeats merge into maximal ones, whose words are removed. Documents are told
apart by ``doc_id`` and text; repeated rows count as two documents with the same text.
NULL text has no words.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from posledger.llm.batches import map_texts
from posledger.llm.storage import stored
from posledger.llm.words import Words, lists

#: Words in a window, and in a seed.
WINDOW, SEED = 35, 8
ANCHORS = T.ArrayType(T.StructType([T.StructField("at", T.IntegerType()), T.StructField("gram", T.LongType()),
                                    T.StructField("context", T.LongType())]))
WINDOWS = T.ArrayType(T.StructType([T.StructField("at", T.IntegerType()), T.StructField("window", T.LongType())]))


def anchor_of_windows(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of all windows, the text each lies in, and where its anchor starts."""
    n = len(words.starts)
    grams = words.runs().of(np.arange(max(0, n - SEED + 1)), np.arange(SEED, max(0, n - SEED + 1) + SEED))
    span = window - SEED + 1
    best, size = np.arange(len(grams)), 1
    while size < span:  # the leftmost smallest hash among ``size`` seeds from each on
        step = min(size, span - size)
        left, right = best[:-step], best[step:]
        best = np.where(grams[left] <= grams[right], left, right)
        size += step
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    starts = np.arange(max(0, n - window + 1))
    starts = starts[text[starts] == text[starts + window - 1]] if len(starts) else starts
    return starts, text[starts], best[starts]


def find_anchors(texts: list[str | None], window: int = WINDOW) -> list:
    """Per text its anchors: word number, hash, and hash of the context."""
    words = Words(texts)
    _, text, anchors = anchor_of_windows(words, window)
    new = np.r_[True, anchors[1:] != anchors[:-1]] if len(anchors) else np.zeros(0, bool)
    text, at = text[new], anchors[new]
    low, high = words.first[text], words.first[text + 1]
    start, end = np.maximum(low, at - (window - SEED)), np.minimum(high, at + window)
    runs = words.runs()
    # Where the anchor lies in the context matters near the ends of a text.
    context = runs.of(start, end) + (at - start).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return [lists(text, len(texts), at=(at - low).astype(np.int32), gram=runs.of(at, at + SEED).view(np.int64),
                  context=context.view(np.int64))]


def find_windows(texts: list[str | None], wanted: list[list[int] | None], window: int = WINDOW) -> list:
    """Per text the hashes of all windows whose anchor is among the ``wanted`` word numbers."""
    words = Words(texts)
    starts, text, anchors = anchor_of_windows(words, window)
    flags = np.zeros(len(words.starts) + 1, bool)
    for first, at in zip(words.first.tolist(), wanted, strict=False):
        flags[first + np.array(at or [], np.int64)] = True
    keep = flags[anchors]
    starts, text = starts[keep], text[keep]
    return [lists(text, len(texts), at=(starts - words.first[text]).astype(np.int32),
                  window=words.runs().of(starts, starts + window).view(np.int64))]


def without_ranges(texts: list[str | None], ranges: list[list[dict] | None]) -> list:
    """Kept words joined by one space, number of words, number of removed words."""
    kept, total, removed = [], [], []
    for text, cuts in zip(texts, ranges, strict=True):
        words = text.encode().split() if text else []
        if cuts:
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, np.clip([c["start"] for c in cuts], 0, len(words)), 1)
            np.add.at(change, np.clip([c["end"] for c in cuts], 0, len(words)), -1)
            keep = (np.cumsum(change)[:-1] == 0).tolist()
        else:
            keep = [True] * len(words)
        kept.append(b" ".join(compress(words, keep)).decode())
        total.append(len(words))
        removed.append(len(words) - sum(keep))
    return [kept, total, removed]


def repeated_ranges(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Word ranges that lie in repeated windows: ``doc_id``, ``text_key``, ``ranges`` of (start, end)."""
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    place = F.struct("doc_id", "text_key", "at")
    anchors = (map_texts(rows, [T.StructField("anchors", ANCHORS)], ["text"], lambda: lambda t: find_anchors(t, window))
               .select("doc_id", "text_key", F.inline("anchors")))
    contexts = anchors.groupBy("gram", "context").agg(F.count("*").alias("n"), F.min(place).alias("first"))
    differing = contexts.groupBy("gram").count().where("count > 1").select("gram", F.lit(True).alias("differ"))
    shared = (contexts.join(differing, "gram", "left").where("n > 1 or differ")
              .select("gram", "context", (F.col("n") > 1).alias("whole"), F.when(F.col("differ"), F.col("first")).alias("first")))
    # One occurrence of each context hands out its windows where contexts differ.
    found = stored(anchors.join(shared, ["gram", "context"])
                   .select("doc_id", "text_key", "at", "whole", place.eqNullSafe(F.col("first")).alias("open"))
                   .where("whole or open"), "repeat-seeds")
    wanted = found.where("open").groupBy("doc_id", "text_key").agg(F.collect_set("at").alias("wanted"))
    windows = stored(map_texts(same_text(rows, wanted, "inner").select("doc_id", "text_key", "text", "wanted"),
                               [T.StructField("windows", WINDOWS)], ["text", "wanted"],
                               lambda: lambda t, w: find_windows(t, w, window))
                     .select("doc_id", "text_key", F.inline("windows")), "repeat-windows")
    repeated = windows.groupBy("window").count().where("count > 1").select("window")
    starts = (windows.join(repeated, "window", "left_semi").select("doc_id", "text_key", "at", (F.col("at") + window).alias("end"))
              .union(found.where("whole").select("doc_id", "text_key", F.greatest(F.col("at") - (window - SEED), F.lit(0)),
                                                 F.col("at") + window)))
    return starts.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct(F.col("at").alias("start"), "end")).alias("ranges"))


def same_text(rows: DataFrame, others: DataFrame, how: str) -> DataFrame:
    """``rows`` joined with what is known of their document and text, NULL ids included."""
    others = others.withColumnsRenamed({"doc_id": "other_id", "text_key": "other_key"})
    return rows.join(others, rows.doc_id.eqNullSafe(others.other_id) & (rows.text_key == others.other_key), how)


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``kept_text``, ``n_words`` and ``n_removed``.

    Each word covered by a window of ``window`` words that also starts anywhere else, in the
    same document or another, is removed; the others are joined by one space.
    """
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    joined = same_text(rows, repeated_ranges(docs, window), "left").select("doc_id", "text", "ranges")
    return map_texts(joined, [T.StructField("kept_text", T.StringType()), T.StructField("n_words", T.LongType()),
                              T.StructField("n_removed", T.LongType())], ["text", "ranges"], lambda: without_ranges
                     ).select("doc_id", "kept_text", "n_words", "n_removed")


def repeat_report(docs: DataFrame) -> DataFrame:
    """Per document its words, those removed as repeated passages, and a digest of the rest."""
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
