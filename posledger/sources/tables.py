"""The raw tables a landing system fills, read as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw tables and the columns each one carries.
RAW_TABLES = {
    "pos_feed_lines": ["file_path", "delivery_id", "arrived_at", "line_no", "record"],
    "lake_lines": ["file_path", "line_no", "record"],
    "bank_lines": ["file_path", "line_no", "record"],
    "copybooks": ["layout_name", "copybook"],
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One raw table of a tables folder (``<tables_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(tables_dir, name))
