"""MinHash fingerprints of documents, and the copies they reveal.

A fingerprint is the signature of a text's shingles of five words: one 16-bit symbol, written
as four hexadecimal digits, per universal hash function. Equal texts have equal
fingerprints; the share of equal symbols estimates the Jaccard similarity of the shingles.

To find copies, fingerprints are cut into bands. Documents that share a band are compared,
on their full sets of shingles, with the first document of that band. Those that are no copy
of any first document are compared with the others of their bands by what sets each apart
from the first.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from posledger.llm.batches import map_texts
from posledger.llm.minhash import permutations, shingles, signatures
from posledger.llm.near_copies import beside_hubs, differences, shingle_sets
from posledger.llm.storage import stored

SHINGLE, SYMBOLS = 5, 64
#: Symbols per band: 16 bands of 4 miss a pair at a similarity of 0.8 once in 5,000 times.
BAND = 4
DIGITS = 4


def fingerprints(*columns: list[str | None]) -> list[list[str]]:
    """The fingerprint of each text of each column."""
    functions = permutations(SYMBOLS)
    out = []
    for texts in columns:
        minima = signatures(*shingles(texts, SHINGLE), functions).astype(">u2")
        out.append([m.tobytes().hex() for m in minima])
    return out


def with_fingerprints(docs: DataFrame, **names: str) -> DataFrame:
    """``docs`` with a fingerprint per keyword: ``fingerprint="text"`` adds that of ``text``.

    NULL and empty texts, and those of white space, share the fingerprint of no shingles.
    """
    return map_texts(docs, [T.StructField(n, T.StringType()) for n in names], list(names.values()), lambda: fingerprints)


def likeness(one: Column, other: Column) -> Column:
    """Share of equal symbols of two fingerprints, from 0 to 1."""
    places = F.sequence(F.lit(0), F.lit(SYMBOLS - 1))
    equal = F.filter(places, lambda i: F.substr(one, i * DIGITS + 1, F.lit(DIGITS)) == F.substr(other, i * DIGITS + 1, F.lit(DIGITS)))
    return F.size(equal) / F.lit(float(SYMBOLS))


def jaccard(one: list[str | None], other: list[str | None]) -> list[list[float]]:
    """Exact similarity of the shingles of pairs of texts; 1 where neither has any."""
    (a, first), (b, second) = shingles(one, SHINGLE), shingles(other, SHINGLE)
    result = []
    for i in range(len(one)):
        x, y = np.unique(a[first[i]:first[i + 1]]), np.unique(b[second[i]:second[i + 1]])
        shared = len(np.intersect1d(x, y, assume_unique=True))
        result.append(shared / (len(x) + len(y) - shared) if len(x) + len(y) else 1.0)
    return [result]


def _compared(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The pairs (``doc_id``, ``copy_of``) that are near copies, with their ``similarity``."""
    both = pairs.join(texts, "doc_id").join(texts.select(F.col("doc_id").alias("copy_of"), F.col("text").alias("other")), "copy_of")
    return map_texts(both, [T.StructField("similarity", T.DoubleType())], ["text", "other"], lambda: jaccard).select(
        "doc_id", "copy_of", "similarity").where(F.col("similarity") >= least)


def copies(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """Documents with an earlier near copy: ``doc_id``, ``copy_of`` and ``similarity``.

    Each document is compared with the document of the smallest ``doc_id`` in each of its
    bands, so a band shared by thousands of copies costs thousands of comparisons, not their
    square. Where that finds no copy, as among pages of one template, documents of a band are
    paired when they share enough of their differences from its first document.
    ``copy_of`` is the most similar of those compared. Texts without words are copies of nothing.
    """
    marked = with_fingerprints(docs.select("doc_id", "text"), fingerprint="text").where("fingerprint not rlike '^f+$'")
    size = BAND * DIGITS
    bands = marked.select("doc_id", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(SYMBOLS // BAND - 1)),
        lambda i: F.xxhash64(i, F.substr("fingerprint", i * size + 1, F.lit(size))))).alias("band"))
    first = bands.groupBy("band").agg(F.min("doc_id").alias("copy_of"), F.count("*").alias("n")).where("n > 1").drop("n")
    pairs = stored(bands.join(first, "band").where("doc_id <> copy_of").select("doc_id", "copy_of").distinct(), "copy-pairs")
    texts = docs.select("doc_id", "text")
    found = stored(_compared(pairs, texts, least), "copies")

    # Only first documents with a document that is still no copy matter; all copies count as one group, never paired in itself.
    single = pairs.join(found, "doc_id", "left_anti").select("copy_of").distinct()
    apart = pairs.join(single, "copy_of", "left_semi").select(F.col("doc_id").alias("id"), F.col("copy_of").alias("hub"))
    wanted = apart.select(F.explode(F.array("id", "hub")).alias("doc_id")).distinct()
    sets = stored(map_texts(texts.join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"]),
                            [T.StructField("set", T.ArrayType(T.LongType()))], ["text"], lambda: lambda t: shingle_sets(t, SHINGLE, lower=False))
                  .select(F.col("doc_id").alias("id"), "set"), "copy-sets")
    percent = math.floor(100 * least)
    group = found.agg(F.min("doc_id").alias("component")).where("component is not null")
    linked = found.select(F.col("doc_id").alias("id")).distinct().crossJoin(F.broadcast(group))
    others = beside_hubs(stored(differences(apart, sets, percent), "copy-differences"), linked, percent)
    found = found.union(_compared(others.select(F.col("b").alias("doc_id"), F.col("a").alias("copy_of")).distinct(), texts, least))
    best = F.max(F.struct("similarity", (-F.col("copy_of")).alias("copy_of"))).alias("best")
    return found.groupBy("doc_id").agg(best).select("doc_id", (-F.col("best.copy_of")).alias("copy_of"), "best.similarity")
