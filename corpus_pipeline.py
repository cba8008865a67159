"""From raw documents to piece ids for training, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns what is left of ``docs``, with the same
columns; the last returns the ids. ``run`` writes every stage's result as Parquet to
the shared folder, so the next one reads it instead of computing it again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posledger.llm import language, leaks, lines, near_copies, pieces
from posledger.llm.queries import piece_model
from posledger.llm.storage import joined, stored


def _beside_text(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, ``lang``, ``source``, and all other columns in ``rest``, where no name can clash."""
    known = ("doc_id", "text", "lang", "source")
    rest = [F.col(c) for c in docs.columns if c.lower() not in known]
    return docs.select(*known, F.struct(*rest, F.lit(0).alias("_")).alias("rest"))


def _as_before(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, in their order, from rows laid out by ``_beside_text``."""
    known = ("doc_id", "text", "lang", "source")
    return changed.select(*[F.col(c) if c.lower() in known else F.col("rest")[c].alias(c) for c in docs.columns])


def identified(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language is clear; those without a letter, without text or on the fence go."""
    dictionaries = language.learn(docs.select("doc_id", "text", "lang"))
    return _as_before(language.identify(_beside_text(docs), dictionaries).where("accepted"), docs)


def without_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without lines that spread over many sites; ``n_chars`` follows the text."""
    changed = _as_before(lines.remove_boilerplate(_beside_text(docs)), docs)
    return changed.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else changed


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest ``doc_id``."""
    copies = near_copies.near_copies(docs).where("doc_id <> component_id").select("doc_id")
    return joined(docs, copies, "doc_id", "left_anti").select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return _as_before(leaks.without_leaks(_beside_text(docs), benchmark), docs)


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id``, the piece ids of its whole text, and the text decoded from them."""
    return pieces.round_trip(docs.select("doc_id", "text"), piece_model()).select("doc_id", "ids", "decoded")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", identified),
    ("boilerplate lines", without_boilerplate),
    ("near copies", without_copies),
    ("benchmark passages", without_benchmark),
    ("piece ids", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
