"""Monthly statements of what each customer was charged."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from posledger.operators.audits import WALK_IN


def statement_entries(tx: DataFrame) -> DataFrame:
    """Settled transactions as numbered statement entries, with the charges so far.

    A statement covers one customer and one month of the run date, so a sale sent late stands on
    the statement of the file it came in. Sales without a customer, or to the walk-in
    code, are on none: what is put in order is never more than one person's month.
    """
    entries = tx.where(F.col("cust_id") != WALK_IN).withColumn("month", F.trunc("run_date", "month"))
    so_far = (Window.partitionBy("cust_id", "month").orderBy("txn_timestamp", "file_path", "line_no")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return entries.select(
        "cust_id", "month", F.count(F.lit(1)).over(so_far).alias("entry_no"), "file_path", "line_no",
        F.col("txn_timestamp").alias("txn_at"), F.col("file_store").alias("store_id"), "txn_id", "payment_mode", "txn_status",
        "amount_paid", "customer_charge", F.sum("customer_charge").over(so_far).cast("decimal(19,2)").alias("charge_to_date"))
