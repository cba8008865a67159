"""Periodic runs against comparing every word with every later one."""

from __future__ import annotations

import random

import pytest

from posledger.llm import periods


def runs_in_python(words: list[str]) -> list[tuple[int, int, int]]:
    """Start, length and period of all runs."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(periods.LEAST, 2 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed_in_python(words: list[str]) -> str:
    gone = {i for start, length, period in runs_in_python(words) for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in gone)


def recursive_words() -> list[list[str]]:
    """The Thue-Morse and the Fibonacci word, which defeat simple hashes or are full of runs."""
    last, fibonacci = "a", "ab"
    while len(fibonacci) < 400:
        last, fibonacci = fibonacci, fibonacci + last
    return [[str(i.bit_count() % 2) for i in range(2500)], list(fibonacci)]


def texts_of(seed: int) -> list[str | None]:
    """Made-up texts over small and large vocabularies, many with a planted period."""
    draw = random.Random(seed)
    texts: list[str | None] = [None, "", " \n\t ", "one", "a " * 12, "a " * 11, "x y " * 6 + "  x y"]
    for _ in range(120):
        n, size = draw.choice([5, 13, 40, 200, 400]), draw.choice([1, 2, 3, 60])
        words = [f"w{draw.randrange(size)}" for _ in range(n)]
        if draw.random() < 0.6:
            at = draw.randrange(n)
            period = 1 + (n - at) // draw.randint(3, 10)
            words = [w if i < at else words[at + (i - at) % period] for i, w in enumerate(words)]
        texts.append(draw.choice([" ", "\n", " \t "]).join(words))
    return [*texts, *[" ".join(w) for w in recursive_words()]]


@pytest.mark.parametrize("tile", [16, 100, periods.TILE])
def test_runs_and_collapsed_texts_equal_brute_force(spark, tile):
    texts = texts_of(tile)
    docs = spark.createDataFrame([(i, t, 1, "k") for i, t in enumerate(texts)], "doc_id long, text string, runs int, text_key string")
    got = {r.doc_id: r for r in periods.collapse_runs(docs, tile).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = text.encode().split() if text else []
        words = [w.decode() for w in words]
        assert [tuple(r) for r in got[i].runs] == runs_in_python(words), text
        assert got[i].kept_text == collapsed_in_python(words)


def test_repeated_rows_and_ids_are_judged_by_themselves(spark):
    rows = [(1, "a b " * 10), (1, "a b " * 10), (1, "c " * 20), (None, "d " * 15), (None, None)]
    got = periods.run_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_runs, r.length or 0, r.period or 0, r.exponent_milli or 0) for r in got) == [
        (0, 0, 0, 0, 0), (0, 1, 15, 1, 15000), (1, 1, 20, 1, 20000), (1, 1, 20, 2, 10000), (1, 1, 20, 2, 10000)]


def test_no_documents_and_a_long_text(spark):
    assert periods.run_report(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    long = " ".join(f"w{i * i % 99_991}" for i in range(120_000))
    row = periods.run_report(spark.createDataFrame([(1, f"{long} {long}")], "doc_id long, text string")).first()
    assert (row.start, row.length, row.period) == (0, 240_000, 120_000)
