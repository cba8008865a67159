"""Mining collocations: phrases of two to four words that stand together more often than apart.

Words are numbered by frequency. Pairs of neighbours are split into tiles of TILE times TILE
numbers: well-filled tiles are counted in a dense array, cell by cell, the others as sorted
coordinates. Pairs that occur often enough are numbered by frequency in turn, and the same
counting is applied to them: two frequent pairs that share a word are a phrase of three, two such
phrases one of four. So a longer phrase is only counted where all its parts are frequent.

Numbers go to every task, for at most RANKED phrases of each length. Beyond them a phrase is known by its
hash, and a bitmap of fixed size tells most of the infrequent ones; what it lets through is
counted exactly and dropped afterwards. Each task adds up its pairs before they are shuffled.

Texts are taken in lower case (A-Z). Marks and line ends separate pieces, and no phrase crosses them. Everything
is counted per language; NULL counts as ``und``. NULL text counts as empty, repeated rows
count as often as they occur, extra columns are ignored, and an empty table has no phrases.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from posledger.llm.batches import slices
from posledger.llm.storage import stored
from posledger.llm.words import Words, mix

LEAST, LONGEST, TOP = 30, 4, 2000
RANKED, TILE = 1 << 20, 1 << 10
#: Pairs from which on a tile is counted in a dense array, pairs counted at once, and bits of the bitmap.
FILLED, BUFFER, BITS = 1 << 17, 1 << 22, 1 << 27
#: Distinct words a task counts before it passes them on.
COUNTED = 500_000
#: What each byte is: 0 part of a word, 1 a blank between words, 2 a mark between pieces.
KIND = np.zeros(256, np.uint8)
KIND[[0x20, 0x09]] = 1
KIND[list(b".,;:!?\x0a\x0b\x0c\x0d")] = 2


class Pieces(Words):
    """The words of ``texts`` in lower case; ``piece`` numbers the piece each lies in."""

    def __init__(self, texts: list[str | None]):
        parts = [t.encode() if t else b"" for t in texts]
        data = np.frombuffer(b"\n".join([b"", *parts, b""]), np.uint8)
        kind = KIND[data]
        blank = kind > 0
        edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
        self.starts, self.ends = edges[::2], edges[1::2]
        self.first = np.searchsorted(self.starts, np.cumsum([1, *[len(p) + 1 for p in parts]]))
        self.data = np.where((data >= 65) & (data <= 90), data + 32, data)
        self.piece = np.cumsum(kind == 2)[self.starts]

    def codes(self, languages: np.ndarray) -> np.ndarray:
        """A hash of each word and the language of its text."""
        return joined(np.repeat(languages.view(np.uint64), np.diff(self.first)), self.hashes())


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A hash of two numbers in this order."""
    return mix(mix(left.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15) + right.astype(np.uint64))


class Numbers:
    """Numbers of frequent words or phrases by their hash: the rank, or a number above all ranks made from the hash."""

    def __init__(self, ranked: np.ndarray, bits: np.ndarray | None):
        self.ranked, self.bits = ranked, bits
        self.order = np.argsort(ranked)
        self.sorted = ranked[self.order]
        # Most are found at once in a table addressed by the hash, where frequent ones go first.
        self.slots = np.zeros(1 << 22, np.int32)
        self.slots[(ranked[::-1] & np.uint64(len(self.slots) - 1)).astype(np.int64)] = np.arange(len(ranked))[::-1]

    def of(self, codes: np.ndarray) -> np.ndarray:
        """-1 for what is infrequent."""
        if not len(self.ranked):
            return np.full(len(codes), -1, np.int64)
        numbers = self.slots[(codes & np.uint64(len(self.slots) - 1)).astype(np.int64)].astype(np.int64)
        rest = np.flatnonzero(self.ranked[numbers] != codes)
        missed = codes[rest]
        places = np.minimum(np.searchsorted(self.sorted, missed), len(self.sorted) - 1)
        numbers[rest] = np.where(self.sorted[places] == missed, self.order[places], -1)
        if self.bits is not None:
            rest = rest[numbers[rest] < 0]
            place = codes[rest] % np.uint64(BITS)
            known = self.bits[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63)) & np.uint64(1)
            numbers[rest] = np.where(known == 1, (codes[rest] >> np.uint64(2)).astype(np.int64) | 1 << 62, -1)
        return numbers


def numbers_of(phrases: DataFrame) -> tuple[np.ndarray, np.ndarray | None]:
    """What Numbers needs to know of ``phrases`` (``code``, ``n``)."""
    ranked = phrases.orderBy(F.desc("n"), "code").limit(RANKED).select("code").toArrow()["code"].to_numpy().view(np.uint64)
    if len(ranked) < RANKED:
        return ranked, None
    place = F.col("code").bitwiseAND(BITS - 1)
    rows = phrases.groupBy(F.shiftright(place, 6).alias("at")).agg(F.bit_or(F.expr(f"shiftleft(1L, int(code & 63))")).alias("bits")).toArrow()
    bits = np.zeros(BITS // 64, np.uint64)
    bits[rows["at"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return ranked, bits


def count_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of numbers and how often each occurs."""
    side = RANKED // TILE
    tile = np.where(np.maximum(left, right) < RANKED, left // TILE * side + right // TILE, side * side)
    found, rest = [], np.ones(len(left), bool)
    for t in np.flatnonzero(np.bincount(tile, minlength=1)[:side * side] >= FILLED):
        inside = tile == t
        rest &= ~inside
        cells = np.bincount(left[inside] % TILE * TILE + right[inside] % TILE, minlength=TILE * TILE)
        filled = np.flatnonzero(cells)
        found.append((t // side * TILE + filled // TILE, t % side * TILE + filled % TILE, cells[filled]))
    left, right = left[rest], right[rest]
    _, first, counts = np.unique(joined(left, right), return_index=True, return_counts=True)
    found.append((left[first], right[first], counts))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def text_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices of bounded size, by their first column."""
    for batch in batches:
        for start, end in slices(pc.fill_null(pc.binary_length(batch.column(0)), 0).to_pylist()):
            yield batch.slice(start, end - start)


def count_words(texts: DataFrame) -> DataFrame:
    """``code``, ``lang``, ``word`` and ``n`` of every word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[tuple] = Counter()

        def flushed() -> pa.RecordBatch:
            code, lang, word = zip(*counts, strict=True)
            return pa.RecordBatch.from_arrays([pa.array(code, pa.int64()), pa.array(lang, pa.string()), pa.array(word, pa.string()),
                                               pa.array(counts.values(), pa.int64())], names=["code", "lang", "word", "n"])
        for part in text_slices(batches):
            words = Pieces(part.column(0).to_pylist())
            languages = part.column(2).to_pylist()
            codes, first, n = np.unique(words.codes(part.column(1).to_numpy()).view(np.int64), return_index=True, return_counts=True)
            text = np.searchsorted(words.first, first, "right") - 1
            data = words.data.tobytes()
            for code, t, start, end, count in zip(codes.tolist(), text.tolist(), words.starts[first].tolist(), words.ends[first].tolist(), n.tolist(), strict=True):
                counts[code, languages[t], data[start:end].decode()] += count
            if len(counts) >= COUNTED:
                yield flushed()
                counts.clear()
        if counts:
            yield flushed()
    return texts.mapInArrow(run, "code long, lang string, word string, n long").groupBy("code", "lang", "word").agg(F.sum("n").alias("n"))


def count_neighbours(texts: DataFrame, known: Callable[[], list[Numbers]]) -> DataFrame:
    """``left``, ``right`` and ``n`` of neighbours: words, or phrases that share all words but one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, *phrases = known()
        waiting: list[tuple[np.ndarray, np.ndarray]] = []

        def counted() -> pa.RecordBatch:
            columns = count_pairs(*map(np.concatenate, zip(*waiting, strict=True)))
            waiting.clear()
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["left", "right", "n"])
        for part in text_slices(batches):
            pieces = Pieces(part.column(0).to_pylist())
            numbers = words.of(pieces.codes(part.column(1).to_numpy()))
            together = pieces.piece[1:] == pieces.piece[:-1]
            at = np.flatnonzero((numbers[:-1] >= 0) & (numbers[1:] >= 0) & together)
            for level in phrases:
                longer = np.full(len(numbers), -1, np.int64)
                longer[at] = level.of(joined(numbers[at], numbers[at + 1]))
                numbers = longer
                at = np.flatnonzero((numbers[:-1] >= 0) & (numbers[1:] >= 0))
            waiting.append((numbers[at], numbers[at + 1]))
            if sum(len(left) for left, _ in waiting) >= BUFFER:
                yield counted()
        if waiting:
            yield counted()
    return texts.mapInArrow(run, "left long, right long, n long").groupBy("left", "right").agg(F.sum("n").alias("n"))


def with_codes(pairs: DataFrame) -> DataFrame:
    """``pairs`` with ``code``, the hash by which tasks know a pair."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(joined(b.column(0).to_numpy(), b.column(1).to_numpy()).view(np.int64))],
                                             names=["left", "right", "n", "code"])
    return pairs.select("left", "right", "n").mapInArrow(run, "left long, right long, n long, code long")


def with_numbers(phrases: DataFrame, known: Callable[[], Numbers]) -> DataFrame:
    """``phrases`` with their ``number`` in place of their ``code``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = known()
        for b in batches:
            yield b.set_column(b.num_columns - 1, "number", pa.array(numbers.of(b.column(b.num_columns - 1).to_numpy().view(np.uint64))))
    rest = [c for c in phrases.columns if c != "code"]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in phrases.select(*rest).schema.fields)
    return phrases.select(*rest, "code").mapInArrow(run, f"{schema}, number long")


def exact(n: Column) -> Column:
    """A count as a decimal, whose products don't overflow."""
    return n.cast("decimal(20,0)")


def with_words(pairs: DataFrame, shorter: DataFrame) -> DataFrame:
    """Pairs of ``shorter`` phrases as phrases: their words, and the counts of all their beginnings and ends."""
    left, right = shorter.alias("l"), shorter.alias("r")
    return (pairs.join(left, F.col("pairs.left") == F.col("l.number")).join(right, F.col("pairs.right") == F.col("r.number"))
            .select("pairs.left", "pairs.right", "pairs.number", "pairs.n", "l.lang", F.concat_ws(" ", "l.phrase", "r.last").alias("phrase"), "r.last",
                    F.concat("l.heads", F.array("l.n")).alias("heads"), F.concat(F.array("r.n"), "r.tails").alias("tails")))


def frequent_phrases(docs: DataFrame, least: int = LEAST, longest: int = LONGEST) -> tuple[DataFrame, list[DataFrame]]:
    """All words with their counts, and a table of the phrases of each length, from one word on."""
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    texts = docs.where("text is not null").select("text", F.xxhash64(lang).alias("language"), lang.alias("lang"))
    words = stored(count_words(texts), "phrase-words")
    context, known = docs.sparkSession.sparkContext, []

    def number(phrases: DataFrame, purpose: str) -> DataFrame:
        known.append(context.broadcast(numbers_of(phrases)))
        return stored(with_numbers(phrases, lambda last=known[-1]: Numbers(*last.value)), purpose)
    none = F.array().cast("array<bigint>")
    levels = [number(words.where(F.col("n") >= least).select("lang", F.col("word").alias("phrase"), F.col("word").alias("last"), "n", "code"), "phrases-1")
              .withColumns({"heads": none, "tails": none})]
    for size in range(2, longest + 1):
        pairs = count_neighbours(texts.drop("lang"), lambda shared=tuple(known): [Numbers(*s.value) for s in shared]).where(F.col("n") >= least)
        numbered = number(stored(with_codes(pairs), f"phrase-pairs-{size}"), f"phrase-numbers-{size}")
        levels.append(stored(with_words(numbered.alias("pairs"), levels[-1]), f"phrases-{size}"))
    return words, levels


def collocations(docs: DataFrame, top: int = TOP, least: int = LEAST) -> DataFrame:
    """The ``top`` phrases of each language by how much their parts depend on each other.

    Cut in two, a phrase found ``a`` times has parts found ``l`` and ``r`` times; its ``score`` is 2,000,000 a / (l + r),
    rounded down, for the cut where that is lowest. A phrase goes if a longer one around it occurs at least 80 % as often.
    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and ``score``.
    """
    words, (_, *levels) = frequent_phrases(docs, least)
    candidates = None
    for phrases, longer in zip(levels, [*levels[1:], None], strict=True):
        if longer is not None:
            around = longer.select(F.col("left").alias("number"), "n").union(longer.select("right", "n")).groupBy("number").agg(F.max("n").alias("around"))
            phrases = phrases.join(around, "number", "left").where(F.coalesce(100 * exact(F.col("around")) < 80 * exact(F.col("n")), F.lit(True)))
        phrases = phrases.select("lang", "phrase", F.col("n").alias("a"), F.arrays_zip("heads", "tails").alias("parts"))
        candidates = phrases if candidates is None else candidates.union(phrases)
    cuts = F.expr("""array_min(transform(parts, (p, i) -> named_struct(
        'score', 2000000BD * cast(a as decimal(20,0)) div (cast(p.heads as decimal(20,0)) + p.tails), 'at', i, 'l', p.heads, 'r', p.tails)))""")
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = candidates.withColumn("cut", cuts).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(words.groupBy("lang").agg(F.sum("n").alias("n")), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
