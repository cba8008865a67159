"""Finding secrets in text: known forms and high-entropy strings, with built-in functions only.

Known forms are credentials assigned to a name (``assign``), access key ids
(``access``) and long hexadecimal strings (``hex``). On top of them, ``entropy`` spans
are strings of the base64 alphabet in which a sliding window reaches a Shannon entropy
that prose and identifiers do not: the counts of the window's characters are updated
by the one that enters and the one that leaves, and the entropy follows from the
running sum of count * log2(count). Each character class has its own threshold.
Strings on the allow-list (placeholders, hashes named as such, links) are not reported
as ``entropy``; the known forms always are.

Positions count code points, the end is exclusive. NULL text counts as empty.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: One of these is in any text with an assigned credential; looking for them is cheaper than the pattern.
NAMES = ("password", "passwd", "secret", "token", "api")
#: Characters an assigned value has at least.
ASSIGNED = 8
ACCESS = "AKIA[A-Z0-9]{12,}"
HEX = "(?<![0-9a-f])[0-9a-f]{32,}"
#: Strings looked at for entropy.
CANDIDATE = "(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
#: Matches whose positions are added up together.
GROUP = 256
#: Windows of a long string that are looked at together.
PIECE = 400
#: Bits per character that a window reaches in a secret, by character class.
HEX_BITS, BASE64_BITS = 3.0, 3.7
#: No secrets: placeholders, links, plain numbers, and words with hyphens, slashes or a number behind them.
ALLOWED = ("(?i)example|sample|dummy|placeholder|changeme|x{6,}|0{8,}|1234567|^[0-9=_/+-]+$"
           "|^[=_/+-]*+[a-z]++(?:[=_/+-]++[a-z]++)*+[=_/+-]*+[0-9]{0,4}$")
SPAN = "struct<start:int,order:int,end:int,kind:string,value:string>"
KINDS = ("assign", "access", "hex", "entropy")


def matches(text: Column, pattern: str, kind: str) -> Column:
    """Array of SPAN of a pattern's matches, leftmost and non-overlapping.

    Splitting at the matches gives the text between them; the lengths of both add up to
    the positions. They are added up in groups, as each step copies the spans before it in its group.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(found.alias("value"), F.split(text, pattern, -1).alias("gap"))
    # The text behind the last match has no partner; its value is NULL.
    pairs = F.filter(pairs, lambda p: p["value"].isNotNull())
    none = F.array().cast(f"array<{SPAN}>")

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("order"), end.alias("end"),
                        F.lit(kind).alias("kind"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["out"], F.array(span)).alias("out"))

    def group_step(state: Column, group: Column) -> Column:
        length = F.aggregate(group, F.lit(0), lambda n, p: n + F.length(p["gap"]) + F.length(p["value"]))
        return F.struct((state["at"] + length).alias("at"), F.concat(state["out"], F.array(F.struct(state["at"].alias("at"), group.alias("pairs")))).alias("out"))

    def spans_of(group: Column) -> Column:
        return F.aggregate(group["pairs"], F.struct(group["at"].alias("at"), none.alias("out")), step, lambda state: state["out"])

    groups = F.transform(F.sequence(F.lit(1), F.size(pairs), F.lit(GROUP)), lambda i: F.slice(pairs, i, GROUP))
    placed = F.aggregate(groups, F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<at:int,pairs:array<struct<value:string,gap:string>>>>").alias("out")),
                         group_step, lambda state: state["out"])
    return F.when(text.rlike(pattern), F.flatten(F.transform(placed, spans_of))).otherwise(none)


def highest_entropy(value: Column) -> Column:
    """The highest Shannon entropy, in bits per character, of WINDOW characters in a row.

    ``value`` is ASCII and at least WINDOW long. ``total`` is the sum of count * log2(count) over the characters
    of the window. When it moves on, only the counts of the character that enters and of the one that leaves change.
    """
    def added(middle: Column, char: Column) -> Column:
        """What one more ``char`` adds to the total of a window that so far is ``middle``."""
        n = (F.length(middle) - F.length(F.replace(middle, char, F.lit("")))).cast("double")
        return F.when(n > 0, (n + 1) * F.log2(n + 1) - n * F.log2(n)).otherwise(F.lit(0.0))

    def moved(state: Column, at: Column) -> Column:
        start = F.greatest(at - WINDOW + 1, F.lit(1))
        middle = F.substring(value, start, at - start)
        leaves = F.when(at > WINDOW, added(middle, F.substring(value, at - WINDOW, F.lit(1)))).otherwise(F.lit(0.0))
        total = state["total"] + added(middle, F.substring(value, at, F.lit(1))) - leaves
        return F.struct(total.alias("total"), F.when(at >= WINDOW, F.least(total, state["least"])).otherwise(state["least"]).alias("least"))

    start = F.struct(F.lit(0.0).alias("total"), F.lit(1e9).alias("least"))
    return F.log2(F.lit(float(WINDOW))) - F.aggregate(F.sequence(F.lit(1), F.length(value)), start, moved, lambda s: s["least"]) / WINDOW


def is_secret(value: Column) -> Column:
    """Whether any window of ``value`` reaches the entropy of a secret. Long strings are looked at piece by piece, up to the first such window."""
    bits = F.when(value.rlike("^([0-9a-f]+|[0-9A-F]+)$"), HEX_BITS).otherwise(BASE64_BITS)
    pieces = F.transform(F.sequence(F.lit(1), F.greatest(F.length(value) - WINDOW + 1, F.lit(1)), F.lit(PIECE)),
                         lambda start: F.substring(value, start, F.lit(PIECE + WINDOW - 1)))
    return ~value.rlike(ALLOWED) & F.exists(pieces, lambda piece: highest_entropy(piece) >= bits)


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with ``secrets``, an array of SPAN ordered by start and kind, for each whole ``text``."""
    text = F.coalesce("text", F.lit(""))
    named = reduce(Column.__or__, [F.lower(text).contains(name) for name in NAMES])
    assigned = F.filter(matches(F.when(named, text).otherwise(""), ASSIGN, "assign"),
                        lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 2)) >= ASSIGNED)
    known = F.concat(assigned, matches(text, ACCESS, "access"), matches(text, HEX, "hex"))
    found = docs.withColumn("secrets", known)
    random = F.filter(matches(text, CANDIDATE, "entropy"), lambda s: is_secret(s["value"]) & ~F.exists(
        "secrets", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))
    return found.withColumn("secrets", F.array_sort(F.concat("secrets", random)))


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document the number of known forms, a digest of their spans, and all spans."""
    known = F.filter("secrets", lambda s: s["kind"] != "entropy")
    count = [F.expr(f"size(filter(secrets, s -> s.kind = '{kind}'))").cast("long").alias(f"n_{kind}") for kind in KINDS[:3]]
    return find_secrets(docs.select("doc_id", "text")).select(
        "doc_id", *count, F.sha2(written(known), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"))
