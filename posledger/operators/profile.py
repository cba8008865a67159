"""Profiles of a table's columns, to notice a faulty load before reports use it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def profile_columns(rows: DataFrame, columns: Sequence[str], by: Column) -> DataFrame:
    """Gaps, distinct values, extremes and the commonest value of ``columns`` per value of ``by``, all exact.

    Equal values are counted first, which Spark combines before it shuffles; the profile
    then reads one row per different value. Numbers are ordered by amount and written plainly, text by code point.
    """
    numbers = {name for name, kind in rows.dtypes if kind.startswith("decimal")}
    cells = F.array(*[F.struct(
        F.lit(name).alias("column_name"),
        (F.col(name) if name in numbers else F.lit(None)).cast("decimal(38,2)").alias("number"),
        F.col(name).cast("string").alias("value")) for name in columns])
    counted = (rows.select(by.alias("part"), F.inline(cells))
               .groupBy("part", "column_name", "number", "value").agg(F.count(F.lit(1)).alias("n")))
    held = F.col("value").isNotNull()
    in_order = F.when(held, F.struct("number", "value"))
    commonest = F.min(F.when(held, F.struct((-F.col("n")).alias("less"), "number", "value")))
    found = counted.groupBy("part", "column_name").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(held, 0).otherwise(F.col("n"))).alias("null_count"),
        F.count("value").alias("distinct_count"), F.min(in_order).alias("least"), F.max(in_order).alias("greatest"),
        commonest.alias("commonest"))
    return found.select("part", "column_name", "row_count", "null_count", "distinct_count", F.col("least.value").alias("least"),
                        F.col("greatest.value").alias("greatest"), F.col("commonest.value").alias("commonest"),
                        F.coalesce(-F.col("commonest.less"), F.lit(0)).cast("bigint").alias("commonest_count"))
