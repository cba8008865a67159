"""Judging URLs by rules and, where no rule fits, by what their host links to.

Rules name a host (with all its subdomains) and a path prefix; the longest fitting rule
decides. Other URLs get the verdict of their host. Trust starts at hosts whose pages the
rules allow and flows along links; distrust starts at hosts whose pages the rules block
and flows against them, to the hosts that link there. Both are personalised PageRanks
over the graph of hosts, computed together by joins. Trust is divided among the hosts linked to. Distrust
comes back as the share of a host's own links that lead there, so it doesn't shrink when many hosts do the
same. A host is blocked when its distrust reaches a threshold and exceeds its trust.

Everything uses built-in functions. Links are counted per pair of hosts before anything
is shuffled, so a host with a third of all pages adds one row per neighbour and task.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from posledger.session import shared_dir

HOST_AND_PATH = "(?s)^.*?://([^/?#]*)([^?#]*)"
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*([a-z][a-z0-9+.-]*://[^\s"'<>]+)"""
#: Share of a rank that flows on, and the number of steps (what is left after them is below 1 %).
DAMPING, STEPS = 0.6, 9
#: Distrust from which on a host is blocked. One that has only blocked pages has 1 at least, and one that only links to such hosts DAMPING.
DISTRUST = 0.55


class Rule(NamedTuple):
    """``host`` with its subdomains, for paths that start with ``path``."""
    host: str
    path: str
    verdict: str


def host_of(url: Column) -> Column:
    """The host with A-Z in lower case; empty without ``://``."""
    host = F.coalesce(F.regexp_extract(url, HOST_AND_PATH, 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, HOST_AND_PATH, 2), F.lit(""))


def with_rule(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``pages`` (with ``host`` and ``path``) with the struct ``found`` of the longest fitting rule, or NULL.

    Rules are looked up once per distinct host, under each of its parent domains.
    """
    labels = F.split("host", "\\.")
    hosts = pages.select("host").distinct().select("host", F.explode(F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))).alias("domain"))
    own = F.struct((F.length("rules.host") + F.length("path")).alias("size"), "path",
                   F.concat("rules.host", "path").alias("rule"), "verdict")
    by_host = (hosts.join(rules.alias("rules"), F.col("domain") == F.col("rules.host"))
               .groupBy(hosts.host).agg(F.collect_set(own).alias("rules")))
    fitting = F.filter("rules", lambda r: F.startswith(F.col("path"), r["path"]))
    return pages.join(by_host, "host", "left").withColumn("found", F.array_max(fitting)).drop("rules")


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts: ``source``, ``target`` and their number ``links``."""
    targets = F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1)))
    return (pages.where("html is not null").select(host_of(F.col("url")).alias("source"), targets.alias("link"))
            .select("source", host_of(F.col("link")).alias("target"))
            .where("source <> '' and target <> '' and source <> target")
            .groupBy("source", "target").agg(F.count("*").alias("links")))


def propagate(seeds: DataFrame, links: DataFrame, damping: float = DAMPING, steps: int = STEPS) -> DataFrame:
    """Ranks per ``kind`` and ``host``, from seeds (``kind``, ``host``, ``seed``) over weighted links.

    ``trust`` follows the links, ``distrust`` goes against them. The state is written to the
    shared folder every few steps, so neither plans nor recomputation grow with the steps.
    """
    shared_dir(seeds.sparkSession)
    total = links.groupBy("source").agg(F.sum("links").alias("total"))
    shares = links.join(total, "source").select("source", "target", (F.col("links") / F.col("total")).alias("share"))
    edges = shares.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), "target", "share").union(
        shares.select(F.lit("distrust"), "target", "source", "share")).checkpoint()
    seeds = seeds.checkpoint()
    ranks = seeds.withColumnRenamed("seed", "rank")
    if edges.isEmpty():  # nothing flows anywhere
        return ranks
    for step in range(1, steps + 1):
        flowing = edges.join(ranks, ["kind", "host"]).select("kind", F.col("target").alias("host"), (damping * F.col("share") * F.col("rank")).alias("rank"))
        ranks = seeds.withColumnRenamed("seed", "rank").union(flowing).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        if step % 3 == 0:
            ranks = ranks.checkpoint()
    return ranks


def judge(pages: DataFrame, rules: Sequence[Rule], distrust: float = DISTRUST) -> DataFrame:
    """A verdict on every page of ``pages`` (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``host``, ``path``, ``rule`` (NULL where none fits), ``verdict``
    (``allow`` or ``block``) and the host's ``trust`` and ``distrust``. URLs that are NULL or
    have no host fit no rule and are allowed.
    """
    spark = pages.sparkSession
    table = spark.createDataFrame([tuple(r) for r in rules], "host string, path string, verdict string")
    urls = with_rule(pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")), table)
    share = [F.avg(F.coalesce((F.col("found.verdict") == v).cast("double"), F.lit(0.0))).alias(k)
             for k, v in (("trust", "allow"), ("distrust", "block"))]
    seeds = (urls.groupBy("host").agg(*share).unpivot("host", ["trust", "distrust"], "kind", "seed")
             .where("seed > 0").select("kind", "host", "seed"))
    ranks = propagate(seeds, host_links(pages)).groupBy("host").agg(
        *[F.coalesce(F.max(F.when(F.col("kind") == k, F.col("rank"))), F.lit(0.0)).alias(k) for k in ("trust", "distrust")])
    blocked = F.coalesce((F.col("distrust") >= distrust) & (F.col("distrust") > F.col("trust")), F.lit(False))
    return urls.join(ranks, "host", "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(blocked, "block").otherwise("allow")).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"))
