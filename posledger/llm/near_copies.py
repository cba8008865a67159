"""Groups of near-duplicate documents by a Hamming join of MinHash signatures.

A document's signature is ``CHUNKS * LENGTH`` symbols of 16 bits, one per hash function.
It is split into CHUNKS chunks. By the pigeonhole principle, two signatures that differ
in fewer than 2 * CHUNKS symbols have a chunk that differs in one symbol at most. Each
chunk is therefore indexed once per symbol left out: all such pairs meet under at least
one key. Pairs with more differences mostly meet, too. All are confirmed on the full
sets of shingles.

Equal sets are grouped first and join as one. Under a key, documents are linked through
one of them, its hub, so thousands of copies cost as many pairs as documents. Where that
leaves documents of one key unconnected, they are compared by what sets each apart from the
hub: two of them can only be near copies when they share enough of these differences.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from posledger.llm.batches import map_texts
from posledger.llm.components import components
from posledger.llm.minhash import permutations, shingles, signatures
from posledger.llm.storage import joined, stored

CHUNKS, LENGTH = 10, 6
#: Symbols in which candidates may differ before they are compared in full: at a similarity of
#: 0.8, twelve of sixty are expected, and more than thirty in one pair out of a hundred million.
DIFFERING = 30
SKETCH = [T.StructField("n_shingles", T.LongType()), T.StructField("set_key", T.BinaryType()),
          T.StructField("signature", T.BinaryType())]


def sketch(texts: list[str | None], size: int) -> list:
    """Number of distinct shingles, a 128-bit key of their set, and the signature, per text."""
    hashes, bounds = shingles(texts, size, lower=True)
    minima = signatures(hashes, bounds, permutations(CHUNKS * LENGTH)).astype("<u2")
    counts, keys = [], []
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        distinct = np.unique(hashes[start:end])
        counts.append(len(distinct))
        keys.append(np.array([distinct.sum(dtype=np.uint64), (distinct * distinct).sum(dtype=np.uint64)]).tobytes())
    return [counts, keys, [m.tobytes() for m in minima]]


def chunk_keys(rows: list[bytes]) -> list:
    """Per signature the keys of its chunks, each with one symbol left out."""
    symbols = np.frombuffer(b"".join(rows), "<u2").reshape(len(rows), CHUNKS, LENGTH).astype(np.uint64)
    weights = permutations(CHUNKS * LENGTH, seed=2)[0].reshape(CHUNKS, LENGTH)
    terms = (symbols + np.uint64(1)) * weights
    keys = (terms.sum(axis=2, keepdims=True, dtype=np.uint64) - terms) ^ permutations(CHUNKS * LENGTH, seed=3)[1].reshape(CHUNKS, LENGTH)
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * (CHUNKS * LENGTH)
    return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.reshape(-1).view(np.int64)))]


def shingle_sets(texts: list[str | None], size: int, lower: bool = True) -> list:
    hashes, bounds = shingles(texts, size, lower)
    return [[np.unique(hashes[a:b]).view(np.int64) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]]


def alike(a: list[bytes], b: list[bytes]) -> list:
    """In how many symbols the signatures differ."""
    one, other = (np.frombuffer(b"".join(x), "<u2").reshape(len(x), -1) for x in (a, b))
    return [pa.array((one != other).sum(axis=1).astype(np.int32))]


def _signed_alike(pairs: DataFrame, signed: DataFrame) -> DataFrame:
    """The pairs (``id``, ``hub``) whose signatures differ in DIFFERING symbols at most."""
    one = signed.select("id", F.col("signature").alias("one"))
    other = signed.select(F.col("id").alias("hub"), F.col("signature").alias("other"))
    return map_texts(joined(joined(pairs, one, "id"), other, "hub"), [T.StructField("differing", T.IntegerType())],
                     ["one", "other"], lambda: alike).where(F.col("differing") <= DIFFERING).select("id", "hub")


def differences(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Per pair (``id``, ``hub``): ``apart``, the shingles that only one of both has, ``weight`` and ``room``.

    With d shingles of the hub missing and a added, weight is 100 d + percent a. The two are near
    copies when it is no more than room, which is (100 - percent) times the size of the hub's set.
    """
    of_hubs = joined(sets, pairs.select(F.col("hub").alias("id")).distinct(), "id", "left_semi").select(
        F.col("id").alias("hub"), F.col("set").alias("hub_set"))
    return joined(joined(pairs, sets, "id"), of_hubs, "hub").select(
        "id", "hub", F.array_except("hub_set", "set").alias("missing"), F.array_except("set", "hub_set").alias("added"),
        (F.size("hub_set") * (100 - percent)).alias("room")).select(
        "id", "hub", F.concat("missing", "added").alias("apart"),
        (100 * F.size("missing") + percent * F.size("added")).alias("weight"), "room")


def _near_hub(differences: DataFrame) -> DataFrame:
    return differences.where("weight <= room").select(F.col("id").alias("a"), F.col("hub").alias("b"))


def beside_hubs(differences: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links between documents of one hub that are still in different groups.

    Two documents that share s of their differences from the hub are near copies when
    (100 + percent) s >= weight + weight - room. One of the two is not near the hub, as both would
    be in its group otherwise, so each document has a least s for any such partner. Only
    differences that several groups have can be shared. With the rarest first, two documents that
    share s of them have a common one that is followed by s - 1 or more in both: only there are they
    paired. The largest group of a difference is joined with the others, never with itself.
    """
    placed = joined(differences, groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    least = F.expr(f"if(weight <= room, floor(weight / {100 + percent}) + 1, ceil((weight - room) / {100 + percent}))")
    apart = placed.select("hub", "id", "component", "weight", "room", least.alias("least"), F.explode("apart").alias("shingle"))
    several = (apart.groupBy("hub", "shingle", "component").agg(F.count("*").alias("n"))
               .groupBy("hub", "shingle").agg(F.sum("n").alias("holders"), F.count("*").alias("components"),
                                              F.max(F.struct("n", "component")).alias("largest"))
               .where("components > 1").select("hub", "shingle", "holders", F.col("largest.component").alias("largest")))
    own = Window.partitionBy("hub", "id")
    first = stored(joined(apart, several, ["hub", "shingle"])
                   .withColumn("place", F.row_number().over(own.orderBy("holders", "shingle")))
                   .withColumn("left", F.count("*").over(own) - F.col("place") + 1)
                   .where("left >= least").drop("least", "holders", "place"), "near-differences")
    pairs = joined(first.where("component <> largest").alias("x"), first.alias("y"), ["hub", "shingle"]).where(
        F.expr(f"x.component <> y.component and {100 + percent} * least(x.left, y.left) >= x.weight + y.weight - x.room")).select(
        "hub", F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()

    one, other = (differences.select("hub", F.col("id").alias(x), F.col("apart").alias(f"apart_{x}"),
                                     F.col("weight").alias(f"weight_{x}"), "room").drop(*["room"] * (x == "b")) for x in "ab")
    shared = F.size(F.array_intersect("apart_a", "apart_b"))
    return joined(joined(pairs, one, ["hub", "a"]), other, ["hub", "b"]).where(
        (100 + percent) * shared >= F.col("weight_a") + F.col("weight_b") - F.col("room")).select("a", "b")


def near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose shingles of ``size`` words overlap by ``percent`` or more.

    ``docs`` has a unique ``doc_id`` and ``text``. Returns one row per row of it: ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest ``doc_id`` that chains of near copies
    reach. Texts without words are near nothing. Rows with a NULL ``doc_id`` form no group and
    have a NULL ``component_id``.
    """
    texts = docs.select("doc_id", "text")
    sketches = stored(map_texts(texts, SKETCH, ["text"], lambda: lambda t: sketch(t, size)).drop("text"), "near-sketches")
    filled = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = filled.groupBy("n_shingles", "set_key").agg(F.min("doc_id").alias("id"))
    signed = stored(joined(filled, classes.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
                    .select(F.col("doc_id").alias("id"), "signature").dropDuplicates(["id"]), "near-signatures")
    keys = map_texts(signed, [T.StructField("keys", T.ArrayType(T.LongType()))], ["signature"], lambda: chunk_keys
                     ).select("id", F.explode("keys").alias("key"))
    met = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    met = stored(joined(keys, met, "key"), "near-keys")
    # A key's hub is its document that meets most others: these were mostly edited from it.
    meetings = met.groupBy("id").agg(F.sum("n").alias("meetings"))
    hubs = joined(met, meetings, "id").groupBy("key").agg(F.max(F.struct("meetings", (-F.col("id")).alias("hub"))).alias("most")).select(
        "key", (-F.col("most.hub")).alias("hub"))
    shared = stored(joined(met.select("id", "key"), hubs, "key"), "near-hubs")

    wanted = met.select(F.col("id").alias("doc_id")).distinct()
    sets = stored(map_texts(joined(texts, wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"]),
                            [T.StructField("set", T.ArrayType(T.LongType()))], ["text"], lambda: lambda t: shingle_sets(t, size))
                  .select(F.col("doc_id").alias("id"), "set"), "near-sets")

    # Each document with the hub of most of its keys, which is mostly the nearest.
    best = (shared.where("id <> hub").groupBy("id", "hub").agg(F.count("*").alias("n"))
            .groupBy("id").agg(F.max(F.struct("n", (-F.col("hub")).alias("hub"))).alias("best"))
            .select("id", (-F.col("best.hub")).alias("hub")))
    links = stored(_near_hub(differences(_signed_alike(best, signed), sets, percent)), "near-links")

    # Where that leaves documents of one key unconnected, with the hub of that key and by their differences from it.
    placed = joined(shared, components(links), "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    apart = stored(differences(joined(shared, mixed.select("key"), "key", "left_semi").select("id", "hub").distinct(), sets, percent),
                   "near-apart")
    links = links.union(_near_hub(apart))
    groups = components(links.union(stored(beside_hubs(apart, components(links), percent), "near-links")))

    of_class = joined(classes, groups, "id", "left").select("n_shingles", "set_key", F.coalesce("component", "id").alias("component"))
    return joined(sketches, of_class, ["n_shingles", "set_key"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))


def near_copy_report(docs: DataFrame) -> DataFrame:
    """Groups of near copies by shingles of two words; the first document of each group is kept."""
    return near_copies(docs, size=2).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
