"""Intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from posledger.session import new_work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet to the cluster's shared folder and read back.

    Cuts the lineage like ``checkpoint()``, but computes the rows only once, survives lost
    executors, and lets later joins see the table's size.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def joined(left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """A join of two tables that both grow with the corpus: always by sorting.

    Spark takes a Parquet table for as large as its compressed files. Rows that take a hundred times
    as much in memory would be collected on the driver and sent to every executor.
    """
    return left.join(right.hint("merge"), on, how)
