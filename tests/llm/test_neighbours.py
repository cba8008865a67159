"""Nearest vectors against comparing all of them."""

from __future__ import annotations

import numpy as np
import pytest

from posledger.llm import neighbours

COLUMNS = "vec_id long, embedding array<double>, score string"


def exact(rows: list[tuple], queries: set[int], k: int) -> dict[int, list[tuple[int, float]]]:
    fit = {i: np.array(x, float) for i, x, _ in rows if i is not None and x and all(c is not None and np.isfinite(c) for c in x) and any(x)}
    result = {}
    for q in queries & fit.keys():
        scored = [(-(fit[q] @ x) / np.sqrt((fit[q] @ fit[q]) * (x @ x)), i) for i, x in fit.items() if i != q and len(x) == len(fit[q])]
        result[q] = [(i, -s) for s, i in sorted((round(s, 12), i) for s, i in scored)[:k]]
    return result


def found(spark, rows: list[tuple], every: int, k: int = 5) -> dict[int, list[tuple[int, float]]]:
    vectors = spark.createDataFrame(rows, COLUMNS)
    result: dict[int, list] = {}
    for r in neighbours.nearest(vectors.where(f"vec_id % {every} = 0"), vectors, k).orderBy("query_id", "rank").collect():
        result.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(result[r.query_id])
    return result


def spread(n: int, size: int, seed: int = 1) -> list[tuple]:
    return [(i, x.tolist(), "s") for i, x in enumerate(np.random.default_rng(seed).normal(size=(n, size)))]


@pytest.mark.parametrize("size", [3, 24, 64])
def test_most_of_the_nearest_are_found_with_exact_scores(spark, size):
    rows = spread(3000, size)
    want, got = exact(rows, set(range(0, 3000, 20)), 5), found(spark, rows, 20)
    assert got.keys() == want.keys() and all(len(g) == 5 for g in got.values())
    assert np.mean([len({i for i, _ in got[q]} & {i for i, _ in want[q]}) / 5 for q in want]) >= 0.93
    scores = {(q, i): s for q, w in exact(rows, {0, 20}, 3000).items() for i, s in w}
    assert all(abs(scores[q, i] - s) < 1e-9 for q in (0, 20) for i, s in got[q])


def test_equal_vectors_rank_by_id(spark):
    rows = [(i, [1.0, 2.0, 2.0], "") for i in range(200, 0, -1)] + [(i, [2.0, 1.0, -i * 1.0], "") for i in range(300, 320)]
    got = found(spark, rows, 100)
    assert [i for i, _ in got[100]] == [1, 2, 3, 4, 5] and got[200] == got[100]


def test_odd_vectors_take_no_part_and_small_tables_return_all(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0], ""), (1, [1.0, 1.0], ""), (2, [-1e200, 0.0], ""), (3, None, ""), (4, [0.0, 0.0], ""), (5, [nan, 1.0], ""),
            (6, [None, 1.0], ""), (7, [inf, 1.0], ""), (8, [], ""), (9, [1.0, 0.0, 0.0], ""), (None, [1.0, 0.0], ""), (1, [1.0, 1.0], "again")]
    got = found(spark, rows, 1)
    assert {q: [i for i, _ in g] for q, g in got.items()} == {0: [1, 2], 1: [0, 2], 2: [1, 0]}
    assert got[0][0][1] == pytest.approx(0.5 ** 0.5) and got[0][1][1] == pytest.approx(-1)
    assert found(spark, [], 1) == {}


def test_queries_in_several_blocks_find_the_same(spark, monkeypatch):
    rows = spread(400, 8)
    whole = found(spark, rows, 4)
    monkeypatch.setattr(neighbours, "BLOCK", 30)
    assert found(spark, rows, 4) == whole
