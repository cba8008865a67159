"""Collocations against counting every phrase of every piece in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from posledger.llm import phrases

COLUMNS = "doc_id long, text string, lang string, n long, phrase string"


def counted_in_python(rows: list[tuple], least: int, top: int) -> set[tuple]:
    found, words = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            piece = re.findall("[^\x20\x09]+", piece)
            words[lang or "und"] += len(piece)
            for size in range(1, 5):
                for i in range(len(piece) - size + 1):
                    found[lang or "und"][tuple(piece[i:i + size])] += 1
    result = set()
    for lang, counts in found.items():
        frequent = {p for p, a in counts.items() if a >= least and len(p) > 1}
        held = {p[i:i + size] for p in frequent for size in range(2, len(p)) for i in range(len(p) - size + 1)
                if 100 * counts[p] >= 80 * counts[p[i:i + size]]}
        scored = []
        for phrase in frequent - held:
            parts = [(counts[phrase[:k]], counts[phrase[k:]]) for k in range(1, len(phrase))]
            score, _, left, right = min((2_000_000 * counts[phrase] // (x + y), k, x, y) for k, (x, y) in enumerate(parts))
            scored.append((-score, -counts[phrase], " ".join(phrase).encode(), left, right))
        result |= {(lang, rank, phrase.decode(), -a, left, right, words[lang], -score)
                   for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1)}
    return result


def rows_of(seed: int, documents: int = 60) -> list[tuple]:
    """Made-up texts with few words, marks anywhere, odd blanks and capitals."""
    draw = random.Random(seed)
    blanks = [" ", " ", " ", " ", "  ", "\t", ", ", ".", "\n", "! "]
    words = ["the", "The", "of", "New", "York", "new", "york", "é", "É", "a-b", "|", " "]
    rows = [(i, "".join(draw.choice(words) + draw.choice(blanks) for _ in range(draw.randrange(120))), draw.choice(["en", "de", None]), 1, "x")
            for i in range(documents)]
    return [*rows, *rows[:3], (None, None, "en", None, None), (-1, "", None, 1, ""), (-2, " ,.\n", "fr", 1, ""), (-3, "ho " * 500, "en", 1, "")]


@pytest.mark.parametrize("seed", [1, 2])
def test_phrases_equal_counting_all_of_them(spark, seed):
    rows = rows_of(seed)
    got = phrases.collocations(spark.createDataFrame(rows, COLUMNS), top=40, least=5).collect()
    assert {tuple(r) for r in got} == counted_in_python(rows, 5, 40)
    assert len(got) == len(set(got)) > 50


def test_no_documents_have_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], COLUMNS)).collect() == []


def test_dense_tiles_and_sorted_coordinates_count_alike(monkeypatch):
    draw = np.random.default_rng(1)
    left, right = draw.zipf(1.3, (2, 50_000)) % phrases.RANKED
    left[:100] |= 1 << 62  # numbers made from hashes
    want = Counter(zip(left.tolist(), right.tolist(), strict=True))
    for filled in (1, 1000, 10**9):
        monkeypatch.setattr(phrases, "FILLED", filled)
        found = phrases.count_pairs(left, right)
        assert dict(zip(zip(found[0].tolist(), found[1].tolist(), strict=True), found[2].tolist(), strict=True)) == want


def test_phrases_beyond_the_ranked_ones_are_found(spark, monkeypatch):
    monkeypatch.setattr(phrases, "RANKED", 4)
    monkeypatch.setattr(phrases, "TILE", 2)
    known = phrases.Numbers(*phrases.numbers_of(spark.createDataFrame([(code * 7919 - 50_000, 100 - code) for code in range(20)], "code long, n long")))
    codes = np.array([code * 7919 - 50_000 for code in range(20)]).view(np.uint64)
    numbers = known.of(codes)
    assert numbers[:4].tolist() == [0, 1, 2, 3] and (numbers[4:] >= 1 << 62).all() and len(set(numbers.tolist())) == 20
    assert known.of(codes + np.uint64(1)).tolist() == [-1] * 20
