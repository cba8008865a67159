"""Benchmark leaks, secrets and URL verdicts against plain Python."""

from __future__ import annotations

import math
import random
import time

from posledger.llm import leaks, links, secrets
from posledger.llm.queries import URL_RULES

SCHEMA = "doc_id long, text string"


def fewest_edits(passage: str, text: str) -> int:
    """Fewest edits that turn ``passage`` into any part of ``text``."""
    row = [0] * (len(text) + 1)
    for i, char in enumerate(passage, 1):
        new = [i]
        for j, other in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (char != other)))
        row = new
    return min(row)


def test_leaks_equal_the_edit_distance_to_every_part(spark):
    draw = random.Random(5)
    letters = "abcdefghijklmnop "
    items = [(i, " ".join("".join(draw.choice(letters) for _ in range(draw.choice([30, 60, 140]))).split())) for i in range(12)]
    docs = []
    for i in range(60):
        passage = list(draw.choice(items)[1])
        for _ in range(draw.randrange(9)):
            at = draw.randrange(len(passage))
            passage[at:at + draw.choice([0, 1, 1])] = draw.choice(["", "z"])
        docs.append((i, "".join(draw.choice(letters) for _ in range(80)) + " " + "".join(passage) + " " + "".join(draw.choice(letters) for _ in range(40))))
    want = set()
    for i, text in docs:
        for item, passage in items:
            passage = leaks.normal(passage)
            budget = min(int(leaks.EDITS * len(passage)), (len(passage) - leaks.Q) // leaks.Q)
            edits = fewest_edits(passage, leaks.normal(text))
            if len(passage) >= leaks.SHORTEST and edits <= budget:
                want.add((i, item, edits))
    got = [(r.doc_id, r.item_id, r.edits) for r in leaks.leak_report(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id long, text string")).collect()]
    assert {g for g in got if len(leaks.normal(dict(items)[g[1]])) >= leaks.SHORTEST} == want and len(want) > 20


def test_short_passages_and_adjacent_repeats_are_found(spark, monkeypatch):
    passage = "seven wizards quietly boil green tea for the king of the hill today"
    items = spark.createDataFrame([(1, passage), (2, "Boil  water"), (3, "boil water"), (4, " \n")], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"{passage} {passage} {passage}"), (2, "boil\nwater boil water"), (3, "parboil waters"), (4, None)], SCHEMA)
    want = [(1, 1, 0), (1, 1, len(passage) + 1), (1, 1, 2 * len(passage) + 2), (2, 2, 0), (2, 2, 11), (2, 3, 0), (2, 3, 11)]
    for block in (leaks.BLOCK, 30):
        monkeypatch.setattr(leaks, "BLOCK", block)
        assert sorted((r.doc_id, r.item_id, r.start) for r in leaks.leak_report(docs, items).collect()) == want
    extra = leaks.without_leaks(docs.selectExpr("doc_id", "text", "1 item_id", "2 start"), items)
    assert sorted(map(tuple, extra.collect()), key=str) == [(3, "parboil waters", 1, 2), (4, None, 1, 2)]


def entropy(text: str) -> float:
    return max(-sum(w.count(c) / len(w) * math.log2(w.count(c) / len(w)) for c in set(w))
               for i in range(len(text) - secrets.WINDOW + 1) for w in [text[i:i + secrets.WINDOW]])


def test_entropy_equals_that_of_every_window(spark):
    draw = random.Random(2)
    alphabets = ["ACGT", "ABCDEFGH", "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"]
    rows = [(i, "".join(draw.choice(draw.choice(alphabets)) for _ in range(draw.choice([20, 21, 50, 399, 420, 900])))) for i in range(60)]
    frame = spark.createDataFrame(rows, SCHEMA)
    for r in frame.select("text", secrets.highest_entropy(frame.text).alias("bits"), secrets.is_secret(frame.text).alias("secret")).collect():
        assert abs(r.bits - entropy(r.text)) < 1e-9
        assert r.secret == (entropy(r.text) >= secrets.BASE64_BITS)


def test_long_strings_and_many_matches_are_handled_in_seconds(spark):
    draw = random.Random(1)
    # Made-up strings, none of them a real key.
    texts = {1: "a-" * 500_000 + "b", 2: "".join(draw.choices("abcXYZ0189+/defGHI", k=1_000_000)), 3: "AbCdAbCdAbCdAbCdAbCd " * 5_000, 4: "f" * 32 + (" " + "0f" * 16) * 3_000}
    started = time.time()
    got = {r.doc_id: r for r in secrets.secret_report(spark.createDataFrame(list(texts.items()), SCHEMA)).collect()}
    assert time.time() - started < 60
    assert (got[1].spans, got[2].spans, got[3].spans) == ("", "entropy:0:1000000", "")
    assert got[4].spans == ",".join(f"hex:{33 * i}:{33 * i + 32}" for i in range(3_001)) and got[4].n_hex == 3_001
    assert secrets.secret_report(spark.createDataFrame([], SCHEMA)).collect() == []


def test_every_host_that_only_links_to_a_blocked_one_is_blocked(spark):
    link = "<a href='http://bad.net/fr/'>x</a>"
    pages = [(0, "http://bad.net/fr/1", ""), *[(i, f"http://linker{i}.org/", link) for i in range(1, 40)],
             (50, "http://mixed.org/", link + "<a href='http://fine.org/'>x</a>"), (51, "http://fine.org/", ""), (51, "http://fine.org/", ""), (52, None, None)]
    schema = "page_id long, url string, html string"
    got = {r.page_id: r.verdict for r in links.judge(spark.createDataFrame(pages, schema), URL_RULES).collect()}
    assert {i for i, verdict in got.items() if verdict == "block"} == set(range(40)) and len(got) == 43
    assert links.judge(spark.createDataFrame([], schema), URL_RULES).collect() == []
