"""Every version of each settled feed line, with the time it held.

A file delivered again replaces its earlier delivery. The history keeps what was replaced, so a
report can be made again as it was at any earlier moment. It stores the lines' records as Parquet per run date and
parses them on reading. Each file also has a row of its own, without a line, that names the last
delivery added: it shows what was added before, also when that delivery had no valid line.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from posledger.functions.paths import date_in_name
from posledger.operators.deliveries import deliveries
from posledger.operators.settlement import settle
from posledger.session import path_exists, shared_dir
from posledger.sinks.layers import write_days
from posledger.sources.feed import transactions_of, with_reject_reason

HISTORY_SCHEMA = ("file_path STRING, line_no BIGINT, record STRING, valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ, "
                  "delivery_id BIGINT, run_date DATE")
HISTORY_COLUMNS = [c.split(" ")[0] for c in HISTORY_SCHEMA.split(", ")]


def line_versions(lines: DataFrame) -> DataFrame:
    """Versions of the valid lines: unbroken runs of deliveries in which a record stays the same.

    ``since`` says from when a line of a delivery held. A version ends when the delivery
    after its last one arrives; one that ends as it begins never held and is left out.
    """
    by_arrival = Window.partitionBy("file_path").orderBy("arrived_at", "delivery_id")
    turns = deliveries(lines).select("delivery_id", F.row_number().over(by_arrival).alias("turn"),
                                     F.lead("arrived_at").over(by_arrival).alias("until"))
    valid = with_reject_reason(lines.join(turns, "delivery_id")).where("reason is null")
    line = Window.partitionBy("file_path", "line_no").orderBy("turn")
    goes_on = (F.lag("turn").over(line) == F.col("turn") - 1) & (F.lag("record").over(line) == F.col("record"))
    numbered = (valid.withColumn("starts", F.when(goes_on, 0).otherwise(1))
                .withColumn("version", F.sum("starts").over(line)))
    return numbered.groupBy("file_path", "line_no", "version").agg(
        F.first("record").alias("record"), F.min("since").alias("valid_from"), F.max_by("until", "turn").alias("valid_to"),
    ).where("valid_to is null or valid_to > valid_from").drop("version")


def _of_days(days: set[date | None]) -> Column:
    return F.col("run_date").isin([d for d in days if d]) | (F.col("run_date").isNull() & F.lit(None in days))


def _days(rows: DataFrame) -> set[date | None]:
    """The calendar days that files are named for."""
    return {r[0] for r in rows.select(date_in_name(F.col("file_path"), "POS_TXN_", ".DAT")).distinct().collect()}


def add_deliveries(spark: SparkSession, path: str, lines: DataFrame) -> int:
    """Add feed deliveries to the history at ``path``, ending the versions they replace; returns how many were new.

    Deliveries are added in the order in which they arrived: one that is not later than the last one stored for
    its file counts as added before and changes nothing. What held so far takes part as
    the delivery before the new ones. Only run dates with a new delivery are rewritten, from a checkpoint of
    their new content.
    """
    shared_dir(spark)
    stored = (spark.read.schema(HISTORY_SCHEMA).parquet(path) if path_exists(spark, path)
              else spark.createDataFrame([], HISTORY_SCHEMA)).where(_of_days(_days(lines)))
    last = stored.where("line_no is null").select("file_path", F.col("delivery_id").alias("last_id"), F.col("valid_from").alias("last_at"))
    later = F.col("last_id").isNull() | (F.struct("arrived_at", "delivery_id") > F.struct("last_at", "last_id"))
    new = deliveries(lines).join(last, "file_path", "left").where(later).checkpoint()
    added = new.count()
    if not added:
        return 0
    stored = stored.where(_of_days(_days(new)))
    columns = ["file_path", "delivery_id", "arrived_at", "line_no", "record"]
    arrived = lines.select(*columns).join(new.select("delivery_id"), "delivery_id", "left_semi").distinct().select(
        *columns, F.col("arrived_at").alias("since"))
    files = new.groupBy("file_path").agg(F.max(F.struct("arrived_at", "delivery_id")).alias("newest"), F.first("last_id").alias("last_id"),
                                         F.first("last_at").alias("last_at"))
    held = (stored.where("valid_to is null").drop("delivery_id").join(files, "file_path").where("last_id is not null")
            .select("file_path", F.col("last_id").alias("delivery_id"), F.col("last_at").alias("arrived_at"), "line_no", "record",
                    F.col("valid_from").alias("since")))
    ended = stored.where("valid_to is not null")
    untouched = stored.where("valid_to is null").join(files, "file_path", "left_anti")
    markers = files.select("file_path", F.col("newest.arrived_at").alias("valid_from"), F.col("newest.delivery_id").alias("delivery_id"))
    changed = line_versions(arrived.union(held)).unionByName(markers, allowMissingColumns=True).withColumn(
        "run_date", date_in_name(F.col("file_path"), "POS_TXN_", ".DAT"))
    content = ended.unionByName(untouched).unionByName(changed, allowMissingColumns=True).select(*HISTORY_COLUMNS)
    write_days(content.checkpoint(), path)
    return added


def settled_versions(spark: SparkSession, path: str, at: datetime | None = None) -> DataFrame:
    """The stored versions as settled transactions; with ``at``, those that held at that moment."""
    versions = spark.read.schema(HISTORY_SCHEMA).parquet(path).where("line_no is not null").drop("delivery_id", "run_date")
    if at:
        versions = versions.where((F.col("valid_from") <= F.lit(at)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(at))))
    return settle(transactions_of(versions.withColumn("reason", F.lit(None).cast("string")))).select(
        "file_path", "line_no", "valid_from", "valid_to", "run_date", F.col("file_store").alias("store_id"), "txn_id", "cust_id",
        "payment_mode", "partner_bank", "amount_paid", "bank_payable", "customer_payable", "txn_status")
