"""Finding and collapsing periodic runs of words, such as menus, spam or a passage pasted again and again.

A run is a stretch in which every word equals the one ``period`` words before it, with the
smallest such period, that no neighbouring word extends. It has at least LEAST words and
holds its period twice.

Periods are searched by octaves, from a power of two to the next. Each octave cuts the texts into
tiles that overlap by more than two of its periods. A run of the octave holds a multiple c of that
power of two and, one period on, the word c + period. So each tile compares what follows and what
precedes its boundaries c with the same one period on: the Z-function of the boundary, taken
both ways, by bisection over hashes of ranges. What a tile cuts off is found by the next one, and
fragments of one document and period that share a whole period are stitched to one run.

NULL text has no words and no runs. Repeated rows are judged alike, each row by itself; an empty
table gives an empty one. Extra columns are ignored.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from posledger.llm.batches import map_texts
from posledger.llm.repeats import same_text, without_ranges
from posledger.llm.words import Words, lists, mix

LEAST = 12
#: Words in a tile at least, without what it shares with the next.
TILE = 1 << 16
#: Primes for hashes of ranges, which thereby also tell apart words in the order of recursive sequences.
PRIMES = (2_147_483_647, 2_147_483_629)
BASE = 1_000_003
FRAGMENTS = T.ArrayType(T.StructType([T.StructField(name, T.IntegerType()) for name in ("start", "end", "period")]))


class Ranges:
    """Compares ranges of a sequence by polynomials modulo two primes."""

    def __init__(self, codes: np.ndarray):
        self.tables = []
        for prime in PRIMES:
            p, powers = np.uint64(prime), np.ones(1, np.uint64)
            while len(powers) <= len(codes):
                powers = np.concatenate([powers, powers * np.uint64(pow(BASE, len(powers), prime)) % p])
            sums = np.zeros(len(codes) + 1, np.uint64)
            np.cumsum(codes % p * powers[:len(codes)] % p, out=sums[1:])
            self.tables.append((p, powers, sums))

    def equal(self, left: np.ndarray, right: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Whether ``length`` items from ``left`` on equal those from ``right`` on, which lies behind."""
        same = np.ones(len(left), bool)
        for p, powers, sums in self.tables:
            same &= (sums[left + length] - sums[left]) % p * powers[right - left] % p == (sums[right + length] - sums[right]) % p
        return same

    def common(self, left: np.ndarray, right: np.ndarray, most: np.ndarray, way: int) -> np.ndarray:
        """How many items agree from ``left`` and ``right`` on (``way`` 1) or right before them (-1), ``most`` at most."""
        def agree(at: np.ndarray, done: np.ndarray, length: np.ndarray | int) -> np.ndarray:
            move = done if way == 1 else -done - length
            return self.equal(left[at] + move, right[at] + move, length)
        found = np.zeros(len(left), np.int64)
        everywhere = np.arange(len(left))
        whole = agree(everywhere, found, most)
        found[whole] = most[whole]
        step = 1 << int(most.max(initial=0)).bit_length()
        while step := step >> 1:
            at = np.flatnonzero(~whole & (found + step <= most))
            at = at[agree(at, found[at], step)]
            found[at] += step
        return found


def pairs(grams: np.ndarray, octave: int) -> np.ndarray:
    """Places c * octave + shift at which a boundary's gram recurs, with shifts from one octave to the next."""
    blocks = -(-len(grams) // octave)
    table = np.zeros(blocks * octave, np.uint64)
    table[:len(grams)] = grams
    table = table.reshape(blocks, octave)
    return np.flatnonzero(table[1:] == table[:-1, :1]) + octave


def find_fragments(texts: list[str | None], tile: int = TILE) -> list:
    """Per text the parts of its runs that lie in one tile: first word, end and period."""
    words = Words(texts)
    codes, first = words.hashes(), words.first
    n, ranges = len(codes), Ranges(codes)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    found = [np.zeros((0, 3), np.int64)]
    octave, size, grams = 1, 1, codes
    while 2 * octave <= np.diff(first).max(initial=0):
        # One side of a boundary agrees over half a period, and over 3 words at least.
        while size < 8 and size * 2 <= max(octave // 2, 3):
            grams, size = mix(grams[:-size] * np.uint64(0x9E3779B97F4A7C15) + grams[size:]), size * 2
        right = np.union1d(pairs(grams, octave), pairs(np.r_[np.zeros(size, np.uint64), grams], octave))
        left = (right // octave - 1) * octave
        right = right[left < n]
        left = left[left < n]
        inside = right < first[text[left] + 1]
        left, right = left[inside], right[inside]
        # Tiles share more than two periods, so a run's first words lie in one of them.
        length, shared = max(tile, 4 * octave), max(LEAST, 4 * octave)
        number = left // length
        again = (left - number * length < shared) & (number > 0)
        left, right, number = np.r_[left, left[again]], np.r_[right, right[again]], np.r_[number, number[again] - 1]
        low = np.maximum(first[text[left]], number * length)
        high = np.minimum(first[text[left] + 1], (number + 1) * length + shared)
        within = right < high
        left, right, low, high = left[within], right[within], low[within], high[within]
        period = right - left
        start = left - ranges.common(left, right, left - low, -1)
        end = right + ranges.common(left, right, high - right, 1)
        long = end - start >= np.maximum(LEAST, 2 * period)
        runs = np.stack([start, end, period], axis=1)[long]
        runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
        # A multiple of a period gives the same stretch.
        found.append(runs[np.r_[True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1)]] if len(runs) else runs)
        octave *= 2
    runs = np.concatenate(found)
    runs = runs[np.argsort(runs[:, 0], kind="stable")]
    group = text[runs[:, 0]] if len(runs) else np.zeros(0, np.int64)
    start, end, period = (runs - np.stack([first[group], first[group], np.zeros(len(group), np.int64)], axis=1)).astype(np.int32).T
    return [lists(group, len(texts), start=start, end=end, period=period)]


def find_runs(docs: DataFrame, tile: int = TILE) -> DataFrame:
    """``doc_id``, ``text_key`` and ``runs`` (``start``, ``length``, ``period``, in this order) of documents that have any."""
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    fragments = (map_texts(rows, [T.StructField("fragments", FRAGMENTS)], ["text"], lambda: lambda t: find_fragments(t, tile))
                 .select("doc_id", "text_key", F.inline("fragments")))
    order = Window.partitionBy("doc_id", "text_key", "period").orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    stitched = (fragments.withColumn("new", F.coalesce(F.col("start") + F.col("period") > reached, F.lit(True)).cast("int"))
                .withColumn("run", F.sum("new").over(order))
                .groupBy("doc_id", "text_key", "period", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
                .groupBy("doc_id", "text_key", "start", "end").agg(F.min("period").alias("period")))
    run = F.struct("start", (F.col("end") - F.col("start")).alias("length"), "period")
    return stitched.groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_list(run)).alias("runs"))


def collapse_runs(docs: DataFrame, tile: int = TILE) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, its ``runs``, and ``kept_text``, in which each run is left with its first period.

    A word goes if any run contains it behind that run's first period; the others are joined by one space.
    """
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    # Without the hint, a few runs would be sent to all tasks and many would not: costs would jump with the size.
    joined = same_text(rows, find_runs(docs, tile).hint("merge"), "left").select("doc_id", "text", F.coalesce("runs", F.array()).alias("runs"))
    repeats = F.transform("runs", lambda r: F.struct((r["start"] + r["period"]).alias("start"), (r["start"] + r["length"]).alias("end")))
    return map_texts(joined.withColumn("repeats", repeats), [T.StructField("kept_text", T.StringType())], ["text", "repeats"],
                     lambda: lambda texts, ranges: without_ranges(texts, ranges)[:1]).select("doc_id", "runs", "kept_text")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document its number of runs, the longest one, and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    written = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return collapse_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).cast("long").alias("start"),
        F.col("longest.length").cast("long").alias("length"), (-F.col("longest.period")).cast("long").alias("period"),
        F.expr("1000L * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(written, 256).alias("runs_sha256"), F.sha2("kept_text", 256).alias("collapsed_sha256"))
