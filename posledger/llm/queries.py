"""The operators over whole tables, each ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from posledger.llm import language, leaks, lines, links, near_copies, neighbours, phrases, pieces, repeats, scoring, secrets

#: Hosts and paths whose pages are wanted or not; the longest fitting rule decides.
URL_RULES = (
    links.Rule("com", "/", "allow"),
    links.Rule("example.com", "/en/", "block"),
    links.Rule("www.example.com", "/en/", "allow"),
    links.Rule("net", "/es/", "block"),
    links.Rule("net", "/fr/", "block"),
)
PIECE_MODEL = "piece_bpe_32k.model"


def piece_model(tokenizer_dir: str | None = None) -> bytes:
    """The BPE model in ``tokenizer_dir``, which defaults to the environment variable TOKENIZER_DIR."""
    return pieces.read_model(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies each document belongs to, and the one to keep of each group."""
    return near_copies.near_copy_report(_documents(spark, tables_dir))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page is allowed, by URL rules or by what its host links to."""
    return links.judge(spark.read.parquet(f"{tables_dir}/pages.parquet"), URL_RULES)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages found in documents, one row each."""
    return leaks.leak_report(_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def boilerplate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents without the lines that spread over many sites."""
    docs = _documents(spark, tables_dir).select("doc_id", "text", "source")
    return lines.remove_boilerplate(docs)


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials, keys and other secrets in each document."""
    return secrets.secret_report(_documents(spark, tables_dir))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere, and a digest of what does not."""
    return repeats.repeat_report(_documents(spark, tables_dir))


def piece_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of each document's piece ids and of the text decoded from them."""
    return pieces.round_trip_digests(_documents(spark, tables_dir), piece_model(tokenizer_dir))


def document_scores(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How likely each document is under models of words and of pieces, learned from most documents."""
    return scoring.score_report(_documents(spark, tables_dir), piece_model(tokenizer_dir))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from part of the labelled ones."""
    return language.predictions(_documents(spark, tables_dir))


def word_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(_documents(spark, tables_dir))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors to every fiftieth one."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return neighbours.nearest(vectors.where("vec_id % 50 = 0"), vectors, 5)
