"""Jobs that keep stored tables up to date: redelivery upserts, and merging one run
date into the published store-day sales.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posledger.operators.settlement import settle
from posledger.plans.common import feed_lines
from posledger.plans.settlement_jobs import _day
from posledger.session import new_work_dir
from posledger.sinks.layers import write_days
from posledger.sinks.line_history import add_deliveries, settled_versions
from posledger.sinks.settled_table import merge_deliveries, settled_table
from posledger.sources.feed import feed_transactions

MERGE_DAY = date(2026, 3, 15)


# --- redelivery upsert -------------------------------------------------------

def arrival_batches(lines: DataFrame, batches: int) -> list[DataFrame]:
    """Split raw feed lines into ``batches`` groups of deliveries by arrival time.

    Deliveries are cut into equal spans of arrival time, so earlier groups hold
    earlier deliveries; only the two bounds of arrived_at reach the driver.
    """
    bounds = lines.agg(F.min("arrived_at").alias("lo"), F.max("arrived_at").alias("hi")).collect()[0]
    if bounds["lo"] is None or batches <= 1:
        return [lines]
    lo, hi = bounds["lo"], bounds["hi"]
    step = (hi - lo) / batches
    cuts = [lo + step * i for i in range(1, batches)]
    groups, prev = [], None
    for cut in cuts + [None]:
        cond = F.lit(True)
        if prev is not None:
            cond = cond & (F.col("arrived_at") > F.lit(prev))
        if cut is not None:
            cond = cond & (F.col("arrived_at") <= F.lit(cut))
        groups.append(lines.where(cond))
        prev = cut
    return groups


def run_redelivery_upsert(spark: SparkSession, lines: DataFrame, table_path: str, batches: int = 4) -> DataFrame:
    """Merge all deliveries into the settled table in arrival order, a few batches at a time."""
    for batch in arrival_batches(lines, batches):
        merge_deliveries(spark, table_path, batch)
    return settled_table(spark, table_path)


def feed_redelivery_upsert(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """The settled-transactions table after merging every feed delivery in arrival order."""
    path = table_path or f"{new_work_dir(spark, 'settled')}/settled"
    return run_redelivery_upsert(spark, feed_lines(spark, tables_dir), path)


def settled_history(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Every version of each settled line with the time it held, stored from all feed deliveries."""
    path = table_path or f"{new_work_dir(spark, 'history')}/history"
    add_deliveries(spark, path, feed_lines(spark, tables_dir))
    return settled_versions(spark, path)


# --- merging one day into store-day sales -------------------------------------

STORE_DAY_SCHEMA = ("txn_date DATE, store_id STRING, txns BIGINT, total_amount DECIMAL(19,2), "
                    "total_bank_payable DECIMAL(19,2), total_customer_payable DECIMAL(19,2), run_date DATE")
STORE_DAY_SUMS = ["total_amount", "total_bank_payable", "total_customer_payable"]


def store_day_contributions(tx: DataFrame) -> DataFrame:
    """What each run date adds to the sales of each transaction date and store."""
    return tx.groupBy(F.to_date("txn_timestamp").alias("txn_date"), "store_id", "run_date").agg(
        F.count(F.lit(1)).alias("txns"),
        F.sum("amount_paid").cast("decimal(19,2)").alias("total_amount"),
        F.sum("bank_payable").cast("decimal(19,2)").alias("total_bank_payable"),
        F.sum("customer_payable").cast("decimal(19,2)").alias("total_customer_payable"))


def build_store_day_sales(tx: DataFrame, path: str) -> None:
    """Write the store-day sales table (one partition per run date) from scratch."""
    write_days(store_day_contributions(tx), path, replace_all=True)


def merge_run_into_store_days(path: str, run_tx: DataFrame, run_date: date) -> None:
    """Merge one run date's transactions into the stored store-day table.

    Only what this run date adds is written, in place of what it added before: merging
    it again changes nothing, and merging it after a correction leaves the corrected sales.
    """
    add = store_day_contributions(run_tx.where(F.col("run_date") == F.lit(run_date)))
    write_days(add, path, days=[run_date])


def store_day_sales(spark: SparkSession, path: str) -> DataFrame:
    """Sales per transaction date and store, over all run dates merged so far."""
    return spark.read.schema(STORE_DAY_SCHEMA).parquet(path).groupBy("txn_date", "store_id").agg(
        F.sum("txns").cast("bigint").alias("txns"),
        *[F.sum(c).cast("decimal(19,2)").alias(c) for c in STORE_DAY_SUMS])


def daily_sales_merge(spark: SparkSession, tables_dir: str, run_date: date | str = MERGE_DAY,
                      table_path: str | None = None) -> DataFrame:
    """Store-day sales of every run date but one, then that run date merged in place."""
    day = _day(run_date)
    path = table_path or f"{new_work_dir(spark, 'store-days')}/store_day_sales"
    tx = settle(feed_transactions(feed_lines(spark, tables_dir)))
    build_store_day_sales(tx.where(F.col("run_date") != F.lit(day)), path)
    merge_run_into_store_days(path, tx, day)
    return store_day_sales(spark, path)
