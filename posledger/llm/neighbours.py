"""Nearest vectors by cosine, found through cross-polytope hashing.

A table turns all vectors by a pseudo-rotation, three rounds of random signs and a fast
Hadamard transform, and files each under its nearest signed axis. A query looks into the
axes it is nearest to, in every table; what it meets there is ranked by the exact cosine.
How many axes a query looks into is set so that a sample finds RECALL of its true neighbours:
few where vectors form clusters, many where they are spread evenly.

Rows never move: queries come to them in blocks of at most BLOCK, and each task returns
its best of a block. So a third of all vectors in one cluster slows no single task down.

Vectors that are NULL, zero or hold NULL or non-finite components take no part, and vectors are
only compared with those of their own length. Rows that repeat an id and its vector count
once. An empty table has no neighbours. Ties go to the smaller id. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from posledger.llm.storage import stored

TABLES, RECALL = 8, 0.97
#: Vectors the number of axes is fitted to at most, and how many of them serve as queries.
SAMPLE, SAMPLE_QUERIES = 20_000, 200
#: Queries that go to the tasks at once, vectors a task compares at once, and scores held at once.
BLOCK, ROWS, SCORES = 16_384, 32_768, 4_000_000


def hadamard(x: np.ndarray) -> np.ndarray:
    """The Hadamard transform of each row, whose length is a power of two, keeping its norm."""
    n, size = x.shape
    step = 1
    while step < size:
        x = x.reshape(n, -1, 2, step)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2)
        step *= 2
    return x.reshape(n, size) / np.float32(size ** 0.5)


def on_axes(unit: np.ndarray, table: int) -> np.ndarray:
    """How near each vector is to each signed axis of a table."""
    size = 1 << (unit.shape[1] - 1).bit_length()
    x = np.zeros((len(unit), size), np.float32)
    x[:, :unit.shape[1]] = unit
    for signs in np.random.default_rng(table).choice(np.array([-1, 1], np.float32), (3, size)):
        x = hadamard(x * signs)
    return np.concatenate([x, -x], axis=1)


def units(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length one; the largest component is taken out first, so no square overflows."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def by_length(ids: pa.Array, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors in double precision that can take part, for each length of vectors."""
    lengths = pc.fill_null(pc.list_value_length(column), 0)
    for size in pc.unique(lengths).to_pylist():
        if size:
            same = pc.equal(lengths, size)
            x = pc.fill_null(column.filter(same).flatten().cast(pa.float64()), float("nan")).to_numpy(zero_copy_only=False).reshape(-1, size)
            fit = np.isfinite(x).all(axis=1) & (x != 0).any(axis=1)
            if fit.any():
                yield ids.filter(same).to_numpy(zero_copy_only=False)[fit], x[fit] + 0.0


def best(query: np.ndarray, row: np.ndarray, score: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` highest scores of each query, ties to the smaller row; repeated pairs count once."""
    order = np.lexsort((row, -score, query))
    query, row = query[order], row[order]
    same = np.r_[False, (query[1:] == query[:-1]) & (row[1:] == row[:-1])] if len(order) else np.zeros(0, bool)
    order, query = order[~same], query[~same]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return order[rank < most]


class Queries(NamedTuple):
    """A block of queries of one length, and per table and axis which of them look there."""
    ids: np.ndarray
    unit: np.ndarray
    looking: list[list[np.ndarray]]


def queries_of(ids: np.ndarray, vectors: np.ndarray, probes: int) -> Queries:
    unit, looking = units(vectors), []
    for table in range(TABLES):
        near = on_axes(unit, table)
        count = min(probes, near.shape[1])
        axes = np.argpartition(-near, count - 1, axis=1)[:, :count].ravel()
        order = np.argsort(axes, kind="stable")
        looking.append(np.split(order // count, np.searchsorted(axes[order], np.arange(1, near.shape[1]))))
    return Queries(ids, unit, looking)


class Search:
    """The nearest vectors to a block of queries among those it is shown."""

    def __init__(self, queries: Queries, k: int):
        self.queries, self.k = queries, k
        self.query, self.row, self.score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        self.bar = np.full(len(queries.ids), -np.inf)

    def show(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        # Of equal vectors, only those with the smallest ids can be among the nearest.
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], np.ascontiguousarray(vectors[order])
        _, kind = np.unique(vectors.view(np.dtype((np.void, vectors.shape[1] * 8))).ravel(), return_inverse=True)
        kept = np.sort(best(kind, ids, np.zeros(len(ids)), self.k + 1))
        ids, unit = ids[kept], units(vectors[kept])
        most = 2 * (self.k + 1)  # so many hold the k nearest and all their equals
        query, row, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        for table, looking in enumerate(self.queries.looking):
            axes = on_axes(unit, table).argmax(axis=1)
            order = np.argsort(axes, kind="stable")
            met = [(query, row, score)]
            for axis, rows in enumerate(np.split(order, np.searchsorted(axes[order], np.arange(1, len(looking))))):
                if len(rows) and len(looking[axis]):
                    step = max(1, SCORES // len(rows))
                    met += [self._compare(looking[axis][i:i + step], rows, unit, most) for i in range(0, len(looking[axis]), step)]
            query, row, score = map(np.concatenate, zip(*met, strict=True))
            top = best(query, row, score, most)
            query, row, score = query[top], row[top], score[top]
        # Sums over single rows don't depend on what else is compared, so equal vectors tie.
        score = (self.queries.unit[query] * unit[row]).sum(axis=1)
        query, row, score = np.r_[self.query, query], np.r_[self.row, ids[row]], np.r_[self.score, score]
        other = row != self.queries.ids[query]
        query, row, score = query[other], row[other], score[other]
        top = best(query, row, score, self.k)
        self.query, self.row, self.score = query[top], row[top], score[top]
        full = np.flatnonzero(np.bincount(self.query, minlength=len(self.bar)) == self.k)
        self.bar[full] = self.score[np.searchsorted(self.query, full, "right") - 1] - 1e-9

    def _compare(self, queries: np.ndarray, rows: np.ndarray, unit: np.ndarray, most: int) -> tuple[np.ndarray, ...]:
        scores = self.queries.unit[queries] @ unit[rows].T
        if len(rows) > most:
            places = np.argpartition(-scores, most - 1, axis=1)[:, :most]
            scores, rows = np.take_along_axis(scores, places, 1), rows[places]
        else:
            rows = np.broadcast_to(rows, scores.shape)
        high = scores >= self.bar[queries][:, None]
        return np.broadcast_to(queries[:, None], scores.shape)[high], rows[high], scores[high]


def probes_for(vectors: DataFrame, k: int) -> int:
    """How many axes a query must look into per table, so that a sample finds RECALL of its nearest vectors.

    The neighbours of a sample are farther away than those among all vectors, so more are found there.
    """
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow().combine_chunks()
    most = 1
    for _, x in by_length(sample["vec_id"].combine_chunks(), sample["embedding"].combine_chunks()) if len(sample) else ():
        unit = units(x)
        queries = np.arange(min(SAMPLE_QUERIES, len(x)))
        scores = unit[queries] @ unit.T
        scores[queries, queries] = -np.inf
        nearest = np.argsort(-scores, axis=1)[:, :min(k, len(x) - 1)]
        ranks = np.full(nearest.shape, 2 * x.shape[1] * 2)
        for table in range(TABLES):
            near = on_axes(unit, table)
            axis = near.argmax(axis=1)[nearest]
            ranks = np.minimum(ranks, (near[queries][:, None, :] > np.take_along_axis(near[queries], axis, 1)[:, :, None]).sum(axis=2) + 1)
        if ranks.size:
            most = max(most, int(np.quantile(ranks, RECALL, method="higher")))
    return most


def search(vectors: DataFrame, block: pa.Table, k: int, probes: int | None) -> DataFrame:
    """The ``k`` nearest vectors to each query of ``block``; with ``probes`` None, all vectors are compared."""
    queries = {x.shape[1]: queries_of(ids, x, probes or 4 * x.shape[1])
               for ids, x in by_length(block["query_id"].combine_chunks(), block["embedding"].combine_chunks())}
    shared = vectors.sparkSession.sparkContext.broadcast(queries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = {size: Search(q, k) for size, q in shared.value.items()}
        waiting: dict[int, list] = {size: [] for size in searches}

        def show(size: int) -> None:
            if waiting[size]:
                searches[size].show(*map(np.concatenate, zip(*waiting[size], strict=True)))
                waiting[size] = []
        for batch in batches:
            for ids, x in by_length(batch.column(0), batch.column(1)):
                size = x.shape[1]
                if size in searches:
                    waiting[size].append((ids, x))
                    if sum(len(i) for i, _ in waiting[size]) >= ROWS:
                        show(size)
        for size, found in searches.items():
            show(size)
            yield pa.RecordBatch.from_arrays([pa.array(found.queries.ids[found.query]), pa.array(found.row), pa.array(found.score)],
                                             names=["query_id", "vec_id", "score"])
    found = vectors.select("vec_id", "embedding").mapInArrow(run, "query_id long, vec_id long, score double").distinct()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest ``vectors`` (``vec_id``, ``embedding``) to each of ``queries`` (the same columns).

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the cosine. A query isn't its own
    neighbour. A query that finds fewer than ``k`` through the tables is compared with all vectors.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where("vec_id is not null and embedding is not null")
    queries = queries.select(F.col("vec_id").cast("long").alias("query_id"), "embedding").where("query_id is not null and embedding is not null")
    probes = probes_for(vectors, k)
    blocks = max(1, -(-queries.count() * 5 // (BLOCK * 4)))  # a hash deals them out unevenly
    results = []
    for number in range(blocks):
        block = queries.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == number).toArrow()
        found = stored(search(vectors, block, k, probes), "neighbours")
        full = found.where(F.col("rank") == k).select("query_id").toArrow()["query_id"]
        short = block.filter(pc.invert(pc.is_in(block["query_id"], full.combine_chunks())))
        if len(short):
            found = found.join(vectors.sparkSession.createDataFrame(short.select(["query_id"])), "query_id", "left_anti").select(*found.columns).union(
                stored(search(vectors, short, k, None), "neighbours"))
        results.append(found)
    found = results[0]
    for more in results[1:]:
        found = found.union(more)
    return found
