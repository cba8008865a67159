"""Inputs shared by the plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from posledger.operators.settlement import settle
from posledger.sources.feed import feed_transactions
from posledger.sources.tables import read_table


def feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pos_feed_lines")


def both_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines of the regular feed and of the retry feed as one feed."""
    columns = ["file_path", "delivery_id", "arrived_at", "line_no", "record"]
    return feed_lines(spark, tables_dir).select(*columns).union(read_table(spark, tables_dir, "retry_feed_lines").select(*columns))


def lake_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lake_lines")


def bank_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bank_lines")


def copybooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "copybooks")


def settled_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid current feed lines, cleaned, dated and charged at the standard rates."""
    return settle(feed_transactions(feed_lines(spark, tables_dir)))
