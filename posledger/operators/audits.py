"""What the feed reveals about lost or doubled sales: payments tried again, and missing transaction numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from posledger.functions.paths import date_in_name, parent_folder
from posledger.functions.text import strip_ws
from posledger.sources.feed import field

#: The customer code of sales without a card shown; it names nobody.
WALK_IN = "CUST10000"
TXN_NUMBER = r"^TXN[0-9]{6}$"


def paid_again(tx: DataFrame) -> DataFrame:
    """FAILED transactions whose customer paid the same amount at the same store within an hour, with ``paid_at``, the first such payment.

    Transactions are dealt by store, customer, amount and clock hour, so the largest store
    spreads over all tasks and no pairs are made: within its hour, a failed payment takes the
    next successful one; else the first of the following hour, if that is near enough.
    """
    key = ["file_store", "cust_id", "amount_paid", "hour"]
    tried = (tx.where(F.col("cust_id").isNotNull() & (F.col("cust_id") != WALK_IN) & F.col("txn_status").isin("FAILED", "SUCCESS"))
             .withColumn("hour", F.date_trunc("hour", "txn_timestamp").cast("timestamp_ntz")))
    paid = F.when(F.col("txn_status") == "SUCCESS", F.col("txn_timestamp"))
    onwards = Window.partitionBy(*key).orderBy("txn_timestamp").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    next_hour = tried.where(paid.isNotNull()).groupBy(*key).agg(F.min("txn_timestamp").alias("next_paid")).withColumn(
        "hour", F.expr("hour - interval 1 hour"))
    failed = tried.withColumn("paid_at", F.min(paid).over(onwards)).where("txn_status = 'FAILED'")
    near = F.when(F.expr("next_paid <= txn_timestamp + interval 1 hour"), F.col("next_paid"))
    return failed.join(next_hour, key, "left").withColumn("paid_at", F.coalesce("paid_at", near)).where("paid_at is not null")


def purchases_per_day(tx: DataFrame) -> DataFrame:
    """Per store and day, how many purchases were paid at once, recovered by another attempt or lost.

    Attempts of one customer at one store over one amount form a purchase as long as each comes within an
    hour of the one before. Those of one clock hour always do, so they are added up first: what is then put in
    order is one row per hour, however many attempts a customer makes. A line sent twice changes nothing.
    """
    key = ["file_store", "cust_id", "amount_paid"]
    status = F.col("txn_status")
    hours = (tx.where((F.col("cust_id") != WALK_IN) & status.isin("FAILED", "SUCCESS"))
             .groupBy(*key, F.date_trunc("hour", "txn_timestamp").alias("hour"))
             .agg(F.min("txn_timestamp").alias("first_at"), F.max("txn_timestamp").alias("last_at"),
                  F.bool_or(status == "FAILED").alias("failed"), F.bool_or(status == "SUCCESS").alias("paid")))
    in_order = Window.partitionBy(*key).orderBy("hour")
    apart = F.col("first_at") > F.lag("last_at").over(in_order) + F.expr("interval 1 hour")
    purchases = (hours.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int"))
                 .withColumn("purchase", F.sum("apart").over(in_order))
                 .groupBy(*key, "purchase")
                 .agg(F.to_date(F.min("first_at")).alias("start_date"), F.bool_or("failed").alias("failed"), F.bool_or("paid").alias("paid")))
    recovered, lost = F.col("failed") & F.col("paid"), ~F.col("paid")

    def amount(which):
        return F.sum(F.when(which, F.col("amount_paid")).otherwise(0)).cast("decimal(19,2)")
    return purchases.groupBy(F.col("file_store").alias("store_id"), "start_date").agg(
        F.count(F.lit(1)).alias("purchases"), F.count_if(~F.col("failed")).alias("paid"), F.count_if(recovered).alias("recovered"),
        F.count_if(lost).alias("lost"), amount(recovered).alias("recovered_amount"), amount(lost).alias("lost_amount"))


def missing_numbers(checked: DataFrame) -> DataFrame:
    """Unbroken ranges of transaction numbers that no valid line of a file has, up to its greatest one.

    ``checked`` holds current lines with their reject reason. Only the numbers that exist are sorted, at
    most 999,999 in a file, so a gap costs one row whatever its length.
    """
    txn_id = strip_ws(field(F.col("record"), "txn_id"))
    number = F.when(F.col("reason").isNull() & txn_id.rlike(TXN_NUMBER), F.nullif(F.substring(txn_id, 4, 6).cast("bigint"), F.lit(0)))
    numbers = checked.select("file_path", number.alias("number"), F.col("reason").isNotNull().cast("bigint").alias("rejected")).groupBy(
        "file_path", "number").agg(F.sum("rejected").alias("rejected"))
    in_file = Window.partitionBy("file_path")
    before = F.coalesce(F.lag("number").over(in_file.orderBy(F.asc_nulls_first("number"))), F.lit(0))
    found = numbers.select("file_path", (before + 1).alias("first_missing"), (F.col("number") - 1).alias("last_missing"),
                           F.sum("rejected").over(in_file).alias("rejected_lines"))
    return found.where("last_missing >= first_missing").select(
        "file_path", "first_missing", "last_missing", (F.col("last_missing") - F.col("first_missing") + 1).alias("missing"), "rejected_lines",
        date_in_name(F.col("file_path"), "POS_TXN_", ".DAT").alias("run_date"), parent_folder(F.col("file_path")).alias("store_id"))
