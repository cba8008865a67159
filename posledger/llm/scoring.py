"""Scoring texts by language models learned from the corpus: word counts and self-attention.

Texts are taken in lower case (A-Z) as words and one end each. The base score comes from
exact word counts over all training documents, with one added to every count. The
attention model reads and predicts the same words as subword ids. Its piece counts cover all training
documents, and its few thousand weights are fitted to the whole text of each: the texts
are dealt into shards of about SHARD pieces and over ROUNDS rounds. In a round, every shard
fits a model of its own to its texts, starting from the average of the round before. Texts
are dealt by hashes and averages are exact sums, so scores do not depend on the cluster.

Words with at least one in SHARE of all occurrences, of which there can be SHARE at most,
are looked up within each task, by their hash. The others are joined with the table of counts, where
none of them is frequent enough to slow one task down. A task looks up and encodes each distinct
word of a slice of texts once.

NULL text counts as empty; it has only its end. No document is left out or cut.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from posledger.llm.attention import Attention, Blocks, branches_of, in_blocks, in_parts, train
from posledger.llm.batches import map_texts, slices
from posledger.llm.storage import stored
from posledger.llm.words import Words

SHARE = 3_000_000
#: Bytes of words whose pieces a task remembers.
REMEMBERED = 8_000_000
SHARD, ROUNDS, RATE = 2_000_000, 4, 0.02
#: Pieces a model is fitted to at least; a smaller corpus is gone through several times.
LEAST = 1_200_000
#: Parameters are added up as whole numbers of 1 / UNIT.
UNIT = 2**24
#: Distinct words a task counts before it passes them on.
COUNTED = 500_000
#: Blocks scored at once, so that they stay in the processor's cache.
PART = 256
END = b""


def words_of(text: str | None) -> list[bytes]:
    return text.encode().lower().split() if text else []


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` (binary) and its number ``n`` in ``text`` of ``docs``; the empty word counts the ends."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def flushed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], names=["word", "n"])
        for batch in batches:
            for text in batch.column(0):
                counts.update(words_of(text.as_py()))
                counts[END] += 1
                if len(counts) >= COUNTED:
                    yield flushed()
                    counts.clear()
        if counts:
            yield flushed()
    return docs.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def ids_of(processor: sentencepiece.SentencePieceProcessor, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The piece ids of all words, and how many each has."""
    ids = processor.encode(words, num_threads=1)
    sizes = np.fromiter(map(len, ids), np.int64, len(ids))
    return np.fromiter(chain.from_iterable(ids), np.int32, sizes.sum()), sizes


def count_pieces(words: DataFrame, model: bytes, size: int) -> np.ndarray:
    """How often each of ``size`` pieces occurs in the counted words, each encoded once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        total = np.zeros(size)
        for batch in batches:
            ids, sizes = ids_of(processor, [w.decode() for w in batch.column(0).to_pylist()])
            total += np.bincount(ids, np.repeat(batch.column(1).to_numpy(), sizes), size)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["piece", "n"])
    rows = words.select("word", "n").mapInArrow(run, "piece long, n double").groupBy("piece").agg(F.sum("n")).collect()
    counts = np.zeros(size)
    counts[[r[0] for r in rows]] = [r[1] for r in rows]
    return counts


class Pieces(NamedTuple):
    """Each id's number, the most frequent first; by number, its branch and the log10 of its share of it; the number
    of the piece that ends texts; and how many pieces were counted."""
    numbers: np.ndarray
    branches: np.ndarray
    shares: np.ndarray
    end: int
    total: int


def learn_pieces(words: DataFrame, model: bytes) -> Pieces:
    """Numbers and branches of pieces from the word counts of the training documents."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    size = processor.vocab_size()
    counts = count_pieces(words, model, size)
    counts[processor.eos_id()] += (words.where(F.length("word") == 0).agg(F.sum("n")).first()[0] or 0)
    order = np.argsort(-counts, kind="stable")
    numbers = np.empty(size, np.min_scalar_type(size))
    numbers[order] = np.arange(size)
    starts_word = np.array([processor.id_to_piece(i)[:1] == "\u2581" for i in order.tolist()])
    return Pieces(numbers, *branches_of(counts[order], starts_word), int(numbers[processor.eos_id()]), int(counts.sum()))


def blocks_of(texts: list[bytes], pieces: Pieces) -> Blocks:
    """Blocks of texts given as the numbers of their pieces."""
    kind = pieces.numbers.dtype
    return in_blocks(np.frombuffer(b"".join(texts), kind), np.array(list(map(len, texts)), np.int64) // kind.itemsize, pieces.end)


def fit(texts: DataFrame, pieces: Pieces) -> Attention:
    """The attention model of all ``texts`` (``doc_id``, ``pieces``), which were counted for ``pieces``."""
    size = len(pieces.numbers)
    attention = Attention(size)
    shards, passes = pieces.total // SHARD + 1, -(-LEAST // max(1, pieces.total))
    texts = texts.select("pieces", F.xxhash64("doc_id", "pieces").alias("place"))
    for turn in range(ROUNDS):
        start, rate = attention.flat(), RATE * min(1.0, 2 * (1 - turn / ROUNDS))

        def run(batches: Iterator[pa.RecordBatch], start: np.ndarray = start, rate: float = rate) -> Iterator[pa.RecordBatch]:
            own = Attention(size)
            own.take(start)
            parts = (part for batch in batches for texts in [batch.column(0).to_pylist()]
                     for a, b in slices([len(t) for t in texts]) for part in in_parts(blocks_of(texts[a:b], pieces)))
            n = train(own, list(parts) * passes if passes > 1 else parts, pieces.branches, rate)
            if n:
                sums = np.rint(np.r_[own.flat(), 1.0].astype(float) * n * UNIT).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums), dtype=np.int32)), pa.array(sums)], names=["at", "total"])

        dealt = texts.where(F.pmod("place", F.lit(ROUNDS)) == turn).repartition(shards, "place").sortWithinPartitions("place")
        rows = dealt.select("pieces").mapInArrow(run, "at int, total long").groupBy("at").agg(F.sum("total")).collect()
        if rows:
            sums = np.array([r[1] for r in sorted(rows)], float)
            attention.take(sums[:-1] / sums[-1])
    return attention


def log10(attention: Attention, texts: list[bytes], pieces: Pieces) -> np.ndarray:
    """log10 probability of the branches that the pieces of each text are on, with its end."""
    blocks, projections = blocks_of(texts, pieces), attention.projections()
    scores = np.zeros(len(texts))
    for start in range(0, len(blocks.first), PART):
        before = max(0, start - 1)  # the first block looks back at the one before it
        part = slice(before, start + PART)
        found = attention.log10(blocks.before[part], pieces.branches[blocks.piece[part]], blocks.first[part], projections) * blocks.counts[part]
        scores += np.bincount(blocks.text[start:start + PART], found.sum(axis=1)[start - before:], len(texts))
    return scores


class Reader:
    """Turns texts into the numbers of their pieces and the known part of their word scores."""

    def __init__(self, frequent: tuple[np.ndarray, np.ndarray], pieces: Pieces, model: bytes):
        (self.hashes, self.logs), self.pieces = frequent, pieces
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.memory: dict[bytes, tuple[bytes, float]] = {}
        self.remembered = 0

    def encoded(self, words: list[bytes]) -> list[tuple[bytes, float]]:
        """The numbers of each word's pieces, and the log10 of their shares of their branches."""
        if self.remembered > REMEMBERED:
            self.memory.clear()
            self.remembered = 0
        new = [w for w in words if w not in self.memory]
        ids, sizes = ids_of(self.processor, [w.decode("utf-8", "replace") for w in new])
        numbers = self.pieces.numbers[ids]
        shares = np.bincount(np.repeat(np.arange(len(new)), sizes), self.pieces.shares[numbers], len(new)).tolist()
        data, bounds = numbers.tobytes(), (np.cumsum([0, *sizes]) * numbers.itemsize).tolist()
        self.memory.update(zip(new, zip([data[a:b] for a, b in zip(bounds, bounds[1:])], shares, strict=True), strict=True))
        self.remembered += sum(map(len, new))
        return [self.memory[w] for w in words]

    def read(self, texts: list[str | None]) -> list:
        """Per text: tokens, frequent ones among them, the sum of their logs, the other words, pieces, and the sum of the shares."""
        words, n = Words(texts, lower=True), len(texts)
        text = np.repeat(np.arange(n), np.diff(words.first))
        hashes, first, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
        data = words.data.tobytes()
        distinct = [data[a:b] for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist(), strict=True)]
        place = np.minimum(np.searchsorted(self.hashes, hashes), max(0, len(self.hashes) - 1))
        frequent = self.hashes[place] == hashes if len(self.hashes) else np.zeros(len(hashes), bool)
        logs = np.where(frequent, self.logs[place], 0) if len(self.hashes) else np.zeros(len(hashes))
        pieces, shares = zip(*self.encoded(distinct), strict=True) if distinct else ((), ())
        kind = self.pieces.numbers.dtype
        sizes = np.array(list(map(len, pieces)), np.int64) // kind.itemsize
        starts, flat = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(pieces), kind)
        length = sizes[which]
        flat = flat[np.repeat(starts[which] - np.cumsum(length) + length, length) + np.arange(length.sum())]
        ends = (np.r_[0, np.cumsum(np.bincount(text, length, n))] * kind.itemsize).astype(np.int32)
        rare = np.flatnonzero(~frequent[which])
        lists = np.r_[0, np.cumsum(np.bincount(text[rare], minlength=n))].astype(np.int32)
        return [np.diff(words.first) + 1, np.bincount(text[frequent[which]], minlength=n), np.bincount(text, logs[which], n),
                pa.ListArray.from_arrays(pa.array(lists), pa.array(distinct, pa.binary()).take(pa.array(which[rare]))),
                pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(ends), pa.py_buffer(flat)]),
                np.bincount(text, np.array(shares)[which], n) + self.pieces.shares[self.pieces.end]]


def frequent_words(words: DataFrame, total: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes, in order, of the words with one in SHARE occurrences at least, and the log10 of their counts plus one."""
    rows = words.where((F.col("n") * SHARE >= total) & (F.length("word") > 0)).toArrow()
    found = Words([b.decode("utf-8", "replace") for b in rows["word"].to_pylist()]).hashes()
    order = np.argsort(found)
    return found[order], np.log10(rows["n"].to_numpy()[order] + 1.0)


def score(docs: DataFrame, words: DataFrame, model: bytes) -> DataFrame:
    """``docs`` without ``text``, with ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    Both scores are log10 probabilities of the whole text. The attention model is fitted to
    the documents that are not ``held_out``, those that ``words`` counts.
    """
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    ends = words.where(F.length("word") == 0).agg(F.sum("n")).first()[0] or 0
    pieces = learn_pieces(words, model)
    context = docs.sparkSession.sparkContext
    shared = context.broadcast((frequent_words(words, total), pieces))
    marked = map_texts(docs, [T.StructField("n_tokens", T.LongType()), T.StructField("n_frequent", T.LongType()),
                              T.StructField("logs", T.DoubleType()), T.StructField("rare", T.ArrayType(T.BinaryType())),
                              T.StructField("pieces", T.BinaryType()), T.StructField("shares", T.DoubleType())], ["text"],
                       lambda: Reader(*shared.value, model).read).drop("text")
    marked = stored(marked.withColumn("row", F.monotonically_increasing_id()), "scores")
    fitted = context.broadcast(fit(marked.where("not held_out"), pieces))
    met = (marked.select("row", F.explode("rare").alias("word")).join(words, "word")
           .groupBy("row").agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1.0)).alias("rare_logs")))
    n_tokens = F.col("n_tokens")
    scored = map_texts(marked.drop("rare"), [T.StructField("score", T.DoubleType())], ["pieces"],
                       lambda: lambda texts: [log10(fitted.value, texts, shared.value[1]).tolist()])
    return (scored.join(met, "row", "left")
            .withColumn("score", F.col("score") + F.col("shares"))
            .withColumn("n_known", F.col("n_frequent") + F.coalesce("n_rare", F.lit(0)) + int(ends > 0))
            .withColumn("train_tokens", F.lit(total).cast("long"))
            .withColumn("base_score", F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) + math.log10(ends + 1) - n_tokens * F.log10(F.lit(float(total + distinct + 1))))
            .drop("row", "n_frequent", "logs", "n_rare", "rare_logs", "pieces", "shares"))


def score_report(docs: DataFrame, model: bytes) -> DataFrame:
    """Scores of every document, learned from those not held out: a seventh, by the CRC-32 of the id."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    docs = docs.select("doc_id", "text", held_out.alias("held_out"))
    words = stored(count_words(docs.where("not held_out")), "word-counts")
    return score(docs, words, model).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
