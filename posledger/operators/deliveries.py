"""Reports about feed deliveries: control totals, corrections and timeliness.

They read the raw ``pos_feed_lines`` rows (every delivery, not only the current
one). A line stored twice in one delivery counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from posledger.functions.money import parse_explicit_decimal
from posledger.functions.paths import date_in_name, parent_folder
from posledger.functions.text import strip_ws
from posledger.operators.settlement import bank_routed, settle
from posledger.sinks.extracts import bank_line
from posledger.sources.feed import (
    LINE_COLUMNS, current_lines, field, latest_deliveries, reject_reason, transactions_of, with_reject_reason,
)

MONEY_SUM = "decimal(19,2)"


def _run_date():
    return date_in_name(F.col("file_path"), "POS_TXN_", ".DAT")


def deliveries(lines: DataFrame) -> DataFrame:
    """One row per delivery: delivery_id, file_path, arrived_at."""
    return lines.select("delivery_id", "file_path", "arrived_at").distinct()


def ranked_deliveries(lines: DataFrame) -> DataFrame:
    """Deliveries numbered per file from the latest (1) backwards, and counted per file.

    The window runs over the delivery table (a handful of rows per file).
    """
    order = Window.partitionBy("file_path").orderBy(F.col("arrived_at").desc(), F.col("delivery_id").desc())
    return deliveries(lines).select(
        "*",
        F.row_number().over(order).alias("recency"),
        F.count(F.lit(1)).over(Window.partitionBy("file_path")).alias("file_deliveries"),
    )


def file_control_totals(lines: DataFrame) -> DataFrame:
    """Control totals per delivery, for operators to compare with the store's own counts."""
    record = F.col("record")
    distinct_lines = lines.select("delivery_id", "file_path", "arrived_at", "line_no", "record").distinct()
    checked = distinct_lines.select(
        "delivery_id", "file_path", "arrived_at",
        (record == "").alias("blank"),
        reject_reason(record).alias("reason"),
        parse_explicit_decimal(field(record, "amount_paid")).alias("amount"),
        (strip_ws(field(record, "txn_status")) == "FAILED").alias("failed"),
    )
    valid = F.col("reason").isNull()
    totals = checked.groupBy("delivery_id", "file_path", "arrived_at").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("blank")).alias("blank_lines"),
        F.count_if(~valid).alias("invalid_lines"),
        F.count_if(valid).alias("valid_lines"),
        F.coalesce(F.sum(F.when(valid, F.col("amount"))), F.lit(0)).cast(MONEY_SUM).alias("total_amount"),
        F.count_if(valid & F.col("failed")).alias("failed_lines"),
    )
    latest = latest_deliveries(lines).select("delivery_id", F.lit(True).alias("latest"))
    return totals.join(latest, "delivery_id", "left").select(
        "delivery_id", "file_path", "arrived_at", "lines", "blank_lines", "invalid_lines",
        "valid_lines", "total_amount", "failed_lines",
        F.coalesce(F.col("latest"), F.lit(False)).alias("is_latest"),
    )


def redelivery_changes(lines: DataFrame) -> DataFrame:
    """Lines that changed between the two latest deliveries of each redelivered file.

    The two versions of a line meet in an aggregation keyed by (file_path,
    line_no), which has at most two rows per key, instead of a full outer join
    whose hot file would land in one task.
    """
    roles = (ranked_deliveries(lines)
             .where((F.col("file_deliveries") >= 2) & (F.col("recency") <= 2))
             .select("delivery_id", (F.col("recency") == 1).alias("is_new")))
    versions = (lines.select("delivery_id", "file_path", "line_no", "record").distinct()
                .join(roles, "delivery_id"))
    is_new = F.col("is_new")
    paired = versions.groupBy("file_path", "line_no").agg(
        F.max(F.when(~is_new, F.col("delivery_id"))).alias("old_delivery_id"),
        F.max(F.when(is_new, F.col("delivery_id"))).alias("new_delivery_id"),
        F.max(F.when(~is_new, F.col("record"))).alias("old_record"),
        F.max(F.when(is_new, F.col("record"))).alias("new_record"),
    )
    pair_ids = (roles.join(deliveries(lines), "delivery_id")
                .groupBy("file_path")
                .agg(F.max(F.when(~is_new, F.col("delivery_id"))).alias("old_id"),
                     F.max(F.when(is_new, F.col("delivery_id"))).alias("new_id")))
    change = (F.when(F.col("old_record").isNull(), F.lit("added"))
              .when(F.col("new_record").isNull(), F.lit("removed"))
              .when(F.col("old_record") != F.col("new_record"), F.lit("changed")))
    return (paired.join(pair_ids, "file_path")
            .withColumn("change", change)
            .where(F.col("change").isNotNull())
            .select("file_path", "line_no", "change",
                    F.col("old_id").alias("old_delivery_id"), F.col("new_id").alias("new_delivery_id"),
                    "old_record", "new_record"))


def bank_corrections(lines: DataFrame) -> DataFrame:
    """What each bank must change in the extract it got for a file's first delivery, to match the latest one.

    Only files delivered again are read in full. The two versions of a bank line meet in one
    aggregation, so no deliveries are joined with each other.
    """
    ends = ranked_deliveries(lines).where("file_deliveries > 1 and (recency = 1 or recency = file_deliveries)").select(
        "delivery_id", (F.col("recency") == 1).alias("latest"))
    delivered = lines.select(*LINE_COLUMNS).join(ends, "delivery_id").distinct()
    routed = bank_routed(settle(transactions_of(with_reject_reason(delivered))))
    version = F.struct(bank_line().alias("line"), F.col("bank_payable").alias("payable"))
    both = routed.groupBy("file_path", "line_no", "partner_bank", "file_store", "run_date").agg(
        F.max(F.when(~F.col("latest"), version)).alias("old"), F.max(F.when(F.col("latest"), version)).alias("new"))
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "withdrawn")
              .when(F.col("old.line") != F.col("new.line"), "altered"))
    old, new = F.col("old.payable"), F.col("new.payable")
    return both.withColumn("change", change).where("change is not null").select(
        "partner_bank", F.col("file_store").alias("store_id"), "run_date", "file_path", "line_no", "change",
        old.alias("old_payable"), new.alias("new_payable"),
        (F.coalesce(new, F.lit(0)) - F.coalesce(old, F.lit(0))).cast("decimal(9,2)").alias("difference"))


def delivery_lag_summary(lines: DataFrame) -> DataFrame:
    """Per store: files, deliveries, redelivered files and how late deliveries land.

    Lag is measured from midnight ending the run date to arrival, in hours,
    from calendar arithmetic on the wall-clock values (no time zone involved).
    """
    arrived = F.col("arrived_at")
    seconds = (
        (F.datediff(F.to_date(arrived), F.col("run_date")) - F.lit(1)).cast("double") * F.lit(86400.0)
        + F.hour(arrived).cast("double") * F.lit(3600.0)
        + F.minute(arrived).cast("double") * F.lit(60.0)
        + F.date_part(F.lit("SECOND"), arrived).cast("double")
    )
    d = deliveries(lines).select(
        "delivery_id", "file_path", "arrived_at",
        parent_folder(F.col("file_path")).alias("store_id"),
        _run_date().alias("run_date"),
    ).withColumn("lag_hours", seconds / F.lit(3600.0))
    per_file = d.groupBy("store_id", "file_path").agg(
        F.count(F.lit(1)).alias("n"),
        F.max("lag_hours").alias("max_lag"),
        F.sum("lag_hours").alias("sum_lag"),
        F.min_by("lag_hours", F.struct("arrived_at", "delivery_id")).alias("first_lag"),
    )
    return per_file.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("n").cast("bigint").alias("deliveries"),
        F.count_if(F.col("n") >= 2).alias("redelivered_files"),
        F.max("max_lag").alias("max_lag_hours"),
        (F.sum("sum_lag") / F.sum("n")).alias("avg_lag_hours"),
        (F.count_if(F.col("first_lag") < 6.0) / F.count(F.lit(1))).cast("double").alias("next_day_share"),
    )


def delivered_store_days(lines: DataFrame) -> DataFrame:
    """(store_id, run_date) of every delivered feed file, whatever its contents."""
    return deliveries(lines).select(
        parent_folder(F.col("file_path")).alias("store_id"), _run_date().alias("run_date"))


def closed_day_drift(lines: DataFrame) -> DataFrame:
    """Store days whose totals moved after the day was first closed.

    A store day (store from the path, transaction date D) is first closed with
    the first delivery (earliest arrived_at, then delivery_id) of the file named
    for D: its valid lines dated D give the closed totals. The final totals are
    those of all valid current lines (each file's latest delivery) dated D, so
    late lines carried by later files and corrected redeliveries both count as
    drift. Only the first and the latest delivery of each file are read; the
    per-file choice runs over the small delivery table.
    """
    order = F.struct("arrived_at", "delivery_id")
    ends = deliveries(lines).groupBy("file_path").agg(
        F.min_by("delivery_id", order).alias("first_id"), F.max_by("delivery_id", order).alias("last_id"))
    roles = ends.select(F.col("first_id").alias("delivery_id"), F.lit(True).alias("is_first"),
                        F.lit(False).alias("is_last")).unionByName(
        ends.select(F.col("last_id").alias("delivery_id"), F.lit(False).alias("is_first"),
                    F.lit(True).alias("is_last")))
    roles = roles.groupBy("delivery_id").agg(F.max("is_first").alias("is_first"), F.max("is_last").alias("is_last"))
    picked = lines.select(*LINE_COLUMNS).distinct().join(roles, "delivery_id")
    tx = transactions_of(picked.withColumn("reason", reject_reason(F.col("record"))))
    day = F.to_date("txn_timestamp")
    closed = F.col("is_first") & (day == F.col("run_date"))
    final = F.col("is_last")
    totals = tx.groupBy(F.col("file_store").alias("store_id"), day.alias("txn_date")).agg(
        F.count_if(closed).alias("closed_txns"),
        F.coalesce(F.sum(F.when(closed, F.col("amount_paid"))), F.lit(0)).cast(MONEY_SUM).alias("closed_amount"),
        F.count_if(final).alias("final_txns"),
        F.coalesce(F.sum(F.when(final, F.col("amount_paid"))), F.lit(0)).cast(MONEY_SUM).alias("final_amount"),
    )
    return totals.where((F.col("closed_txns") != F.col("final_txns"))
                        | (F.col("closed_amount") != F.col("final_amount"))).select(
        "store_id", "txn_date", "closed_txns", "closed_amount", "final_txns", "final_amount",
        (F.col("final_txns") - F.col("closed_txns")).alias("txn_change"),
        (F.col("final_amount") - F.col("closed_amount")).cast(MONEY_SUM).alias("amount_change"))


def double_send_exposure(lines: DataFrame) -> DataFrame:
    """Per store (from the path) and month of the run date: transactions a
    terminal sent twice -- a valid current line identical to the line just
    before it in the same delivery -- with the amount and charges settled for
    the second copy.

    Each current line stands under its own number and under the next one, then
    lines are grouped by (delivery_id, line_no): a key holds at most its own
    line and the one before it, so no file goes to one task.
    """
    places = F.inline(F.array(F.struct(F.col("line_no").alias("place"), F.lit(True).alias("is_self")),
                              F.struct((F.col("line_no") + F.lit(1)).alias("place"), F.lit(False).alias("is_self"))))
    stacked = current_lines(lines).select("delivery_id", "file_path", "record", places).withColumnRenamed(
        "place", "line_no").repartition("delivery_id", "line_no")
    paired = stacked.groupBy("delivery_id", "file_path", "line_no").agg(
        F.max(F.when(F.col("is_self"), F.col("record"))).alias("record"),
        F.max(F.when(~F.col("is_self"), F.col("record"))).alias("previous"))
    seconds = paired.where(F.col("record") == F.col("previous")).drop("previous")
    tx = settle(transactions_of(seconds.withColumn("reason", reject_reason(F.col("record")))))
    return tx.groupBy(F.col("file_store").alias("store_id"), F.trunc("run_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("double_sends"),
        F.sum("amount_paid").cast(MONEY_SUM).alias("total_amount"),
        F.sum("bank_charge").cast(MONEY_SUM).alias("total_bank_charge"),
        F.sum("customer_charge").cast(MONEY_SUM).alias("total_customer_charge"),
    )
