"""Removing boilerplate lines that spread over many sites.

The spread of a line is the number of distinct sites (``source``) whose documents hold
it. A HyperLogLog sketch per line estimates it; sketches merge map-side, so a line on
half of all pages costs no more than any other. Where the estimate comes near the
threshold, within the sketch's error, the line's sites are counted exactly.

Lines are compared without the white space around them; those of white space alone are no
lines here. Lines under ``LEAST_CHARS`` characters recur by chance, so they are counted
together with the line before or behind them, or with the start or end of the text. A NULL
source is a site of its own.

Documents that consist mostly of such lines are copies, or short pages between a header and
a footer. They lose the lines that spread over as many sites without such documents. What
spreads by copies alone stays: removing it would wipe out every copy, and choosing one of
them is the work of near-duplicate removal. A text of which nothing would be left stays whole for the same
reason. NULL and empty texts come back as they were.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from posledger.llm.storage import stored

#: Distinct sites from which on a line is boilerplate.
SITES = 8
#: Characters from which on a line is counted by itself.
LEAST_CHARS = 20
#: Sketches have 2**LG_K registers; estimates within NEAR of the threshold are counted exactly.
LG_K, NEAR = 10, 0.25
#: Share of a document's characters that boilerplate may take; above it the document may be a copy.
MOST = 0.5


def _trimmed(line: Column) -> Column:
    return F.trim(line, F.lit(" \t\r\f\v"))


def _lines(docs: DataFrame) -> DataFrame:
    """Every line with text: its document and that one's length, position, length, site and hash.

    Short lines have two rows, one hash with each neighbour.
    """
    split = F.transform(F.split("text", "\n"), lambda line, at: F.struct(
        at.alias("at"), F.length(line).alias("chars"), F.length(_trimmed(line)).alias("filled"), F.xxhash64(_trimmed(line)).alias("key")))
    edge = F.array(F.lit(0).cast("long"))
    keys = F.when(F.col("line.filled") >= LEAST_CHARS, F.array("line.key")).otherwise(F.array(
        F.xxhash64(F.lit("behind"), "before", "line.key"), F.xxhash64(F.lit("before"), "line.key", "behind")))
    return (docs.where("length(text) > 0")
            .select("doc_id", F.xxhash64("text").alias("text_key"), F.length("text").alias("size"),
                    F.coalesce(F.xxhash64("source"), F.lit(0)).alias("site"),
                    F.filter(split, lambda line: line["filled"] > 0).alias("lines"))
            .select("doc_id", "text_key", "size", "site", F.explode(F.arrays_zip(
                F.col("lines").alias("line"), F.concat(edge, F.slice("lines.key", 1, F.greatest(F.size("lines") - 1, F.lit(0)))).alias("before"),
                F.concat(F.slice("lines.key", 2, F.size("lines")), edge).alias("behind"))).alias("near"))
            .where("near.line is not null")
            .select("doc_id", "text_key", "size", "site", "near.*")
            .select("doc_id", "text_key", "size", "site", "line.at", "line.chars", F.explode(keys).alias("line_key")))


def boilerplate(docs: DataFrame, sites: int = SITES) -> DataFrame:
    """``line_key``, a hash, of each line, or short line and neighbour, found on at least ``sites`` distinct sites."""
    lines = _lines(docs).select("line_key", "site")
    # A line can't be on more sites than it has occurrences; most lines end here.
    frequent = lines.groupBy("line_key").count().where(F.col("count") >= sites).select("line_key")
    lines = lines.join(frequent, "line_key", "left_semi")
    spread = lines.groupBy("line_key").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(LG_K))).alias("estimate"))
    low, high = sites * (1 - NEAR), sites * (1 + NEAR)
    near = spread.where(F.col("estimate").between(low, high)).select("line_key")
    exact = (lines.join(near, "line_key", "left_semi").distinct()
             .groupBy("line_key").count().where(F.col("count") >= sites).select("line_key"))
    return spread.where(F.col("estimate") > high).select("line_key").union(exact)


def _cuts(docs: DataFrame, sites: int, most: float) -> DataFrame:
    """Per document (``doc_id``, ``text_key``) the positions ``cut`` of the lines to remove, and whether it is ``mostly`` boilerplate."""
    found = (_lines(docs).join(boilerplate(docs, sites), "line_key", "left_semi")
             .groupBy("doc_id", "text_key", "size").agg(F.collect_set(F.struct("at", "chars", "line_key")).alias("found"),
                                                            F.collect_set("site").alias("sites")))
    places = F.array_distinct(F.transform("found", lambda f: F.struct(f["at"], f["chars"])))
    chars = F.aggregate(places, F.lit(0), lambda total, p: total + p["chars"])
    found = stored(found.select("doc_id", "text_key", "found", "sites", (chars > most * F.col("size")).alias("mostly")), "boilerplate")
    on_pages = (found.where("not mostly").select("found", F.explode("sites").alias("site"))
                .select("site", F.explode("found.line_key").alias("line_key")).distinct()
                .groupBy("line_key").count().where(F.col("count") >= sites).select("line_key"))
    shared = (found.where("mostly").select("doc_id", "text_key", F.inline("found")).join(on_pages, "line_key", "left_semi")
              .groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_set("at")).alias("cut")))
    return found.where("not mostly").select("doc_id", "text_key", F.array_sort(F.array_distinct("found.at")).alias("cut"), "mostly").union(
        shared.select("*", F.lit(True)))


def remove_boilerplate(docs: DataFrame, sites: int = SITES, most: float = MOST) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, ``source`` and any others) without boilerplate lines.

    ``text`` loses the lines and the column ``removed_lines`` (long) counts them.
    Repeated rows get the same result each.
    """
    found = _cuts(docs, sites, most)
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("key"))
    joined = rows.join(found, F.col("id").eqNullSafe(found.doc_id) & (F.col("key") == found.text_key), "left")
    lines = F.split("row.text", "\n")
    # Lines with text that would be left.
    left = F.size(F.filter(lines, lambda line, at: (F.length(_trimmed(line)) > 0) & ~F.array_contains("cut", at)))
    cut = F.when(~F.col("mostly") | (left > 0), F.col("cut"))
    joined = joined.select("row", cut.alias("cut"), lines.alias("lines"))
    # The lines between one cut and the next, from before the first to behind the last.
    between = F.expr("""flatten(transform(sequence(0, size(cut)), i ->
        slice(lines, if(i = 0, 0, cut[i - 1] + 1) + 1,
              if(i = size(cut), size(lines), cut[i]) - if(i = 0, 0, cut[i - 1] + 1))))""")
    text = F.when(F.col("cut").isNotNull(), F.array_join(between, "\n")).otherwise(F.col("row.text"))
    others = [c for c in docs.columns if c.lower() != "removed_lines"]
    return joined.select(*[text.alias(c) if c.lower() == "text" else F.col("row")[c].alias(c) for c in others],
                         F.coalesce(F.size("cut"), F.lit(0)).cast("long").alias("removed_lines"))
