"""Reconciliation of the banks' returned settlement lines with the lake extract.

Both sides are keyed by (store_id, run_date, txn_id). Instead of a full outer
join, the two sides are stacked and grouped by the key: each key has at most one
row per side, so no key can overload a task, and every key gives exactly one
result row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posledger.operators.settlement import BANK_RATE, charge_columns

KEY = ["store_id", "run_date", "txn_id"]


def pair_sides(lake: DataFrame, bank: DataFrame, rate: float = BANK_RATE) -> DataFrame:
    """Every key of either side with its status, 'matched' for a full match.

    ``lake``: store_id, run_date, txn_id, partner_bank, amount_paid,
    bank_payable (rows routed to a bank). ``bank``: store_id, run_date,
    txn_id, partner_bank (from the file name), amount_paid, bank_charge,
    bank_payable. Status: 'missing_at_bank', 'unknown_to_lake', 'bank_differs'
    (bank, amount or payable differ), 'charge_differs' (only the bank's charge
    differs from the charge computed from the amount) or 'matched'.
    """
    # One struct per side keeps its values together, also where several rows share a key.
    sides = {"lake": lake.select(*KEY, F.struct("partner_bank", "amount_paid", "bank_payable").alias("lake")),
             "bank": bank.select(*KEY, F.struct("partner_bank", "amount_paid", "bank_payable", "bank_charge").alias("bank"))}
    both = sides["lake"].unionByName(sides["bank"], allowMissingColumns=True).groupBy(*KEY).agg(
        F.max("lake").alias("lake"), F.max("bank").alias("bank"))
    paired = both.select(
        *KEY, F.col("lake").isNotNull().alias("on_lake"), F.col("bank").isNotNull().alias("on_bank"),
        F.col("lake.partner_bank").alias("lake_bank"), F.col("bank.partner_bank").alias("bank_bank"),
        F.col("lake.amount_paid").alias("lake_amount"), F.col("bank.amount_paid").alias("bank_amount"),
        F.col("lake.bank_payable").alias("lake_bank_payable"), F.col("bank.bank_payable").alias("bank_bank_payable"),
        F.col("bank.bank_charge").alias("bank_charge"))
    expected_charge, _ = charge_columns(F.col("bank_amount"), rate)
    same = (F.col("lake_bank").eqNullSafe(F.col("bank_bank"))
            & F.col("lake_amount").eqNullSafe(F.col("bank_amount"))
            & F.col("lake_bank_payable").eqNullSafe(F.col("bank_bank_payable")))
    status = (F.when(~F.col("on_bank"), F.lit("missing_at_bank"))
              .when(~F.col("on_lake"), F.lit("unknown_to_lake"))
              .when(~same, F.lit("bank_differs"))
              .when(~F.col("bank_charge").eqNullSafe(expected_charge), F.lit("charge_differs"))
              .otherwise(F.lit("matched")))
    return paired.select(*KEY, status.alias("status"), "lake_bank", "bank_bank", "lake_amount", "bank_amount",
                         "lake_bank_payable", "bank_bank_payable", "bank_charge")


def reconcile_banks(lake: DataFrame, bank: DataFrame, rate: float = BANK_RATE) -> DataFrame:
    """Keys that do not match exactly, with each side's values (see :func:`pair_sides`)."""
    return pair_sides(lake, bank, rate).where(F.col("status") != F.lit("matched"))


def reconciliation_summary(paired: DataFrame) -> DataFrame:
    """Per bank (the bank's own name, else the lake's), month of the run date and
    status: keys, and the amounts each side reports for them.
    """
    return paired.groupBy(
        F.coalesce(F.col("bank_bank"), F.col("lake_bank")).alias("partner_bank"),
        F.trunc(F.col("run_date"), "month").alias("month"),
        "status",
    ).agg(
        F.count(F.lit(1)).alias("txns"),
        F.coalesce(F.sum("lake_amount"), F.lit(0)).cast("decimal(19,2)").alias("lake_amount"),
        F.coalesce(F.sum("bank_amount"), F.lit(0)).cast("decimal(19,2)").alias("bank_amount"),
    )
