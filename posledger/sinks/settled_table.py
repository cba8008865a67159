"""The settled-transactions table: one row per valid line of each file's latest delivery.

Each file also has a row of its own, without a line or an amount, that names its latest
delivery: a delivery without valid lines empties the file, and no older one can return.

The table is Parquet partitioned by ``run_date``. :func:`merge_deliveries`
merges a batch of feed deliveries into it as an upsert by (store, run date,
line): a delivery newer than the one stored for its file replaces that file's
rows, lines it lacks are deleted, and an older or already applied delivery
changes nothing. Only the run dates a batch touches are rewritten
(copy-on-write with dynamic partition overwrite); the new content of those
days is checkpointed to the shared folder first, so the write never reads the
files it replaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posledger.functions.paths import date_in_name, parent_folder
from posledger.operators.settlement import settle
from posledger.session import path_exists, shared_dir
from posledger.sinks.layers import write_days
from posledger.sources.feed import LINE_COLUMNS, reject_reason, transactions_of

SETTLED_SCHEMA = (
    "file_path STRING, store_id STRING, line_no BIGINT, delivery_id BIGINT, arrived_at TIMESTAMP_NTZ, "
    "txn_id STRING, cust_id STRING, payment_mode STRING, partner_bank STRING, amount_paid DECIMAL(9,2), "
    "bank_charge DECIMAL(9,2), bank_payable DECIMAL(9,2), customer_charge DECIMAL(9,2), "
    "customer_payable DECIMAL(9,2), txn_status STRING, run_date DATE"
)
SETTLED_COLUMNS = [c.split(" ")[0] for c in SETTLED_SCHEMA.split(", ")]
PUBLISHED_COLUMNS = ["run_date", "store_id", "line_no", "delivery_id", "txn_id", "cust_id", "payment_mode",
                     "partner_bank", "amount_paid", "bank_charge", "bank_payable", "customer_charge",
                     "customer_payable", "txn_status"]


def read_settled(spark: SparkSession, path: str) -> DataFrame:
    """The stored table (empty when it does not exist yet)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], SETTLED_SCHEMA)
    return spark.read.schema(SETTLED_SCHEMA).parquet(path)


def newest_per_file(batch_lines: DataFrame) -> DataFrame:
    """The latest delivery of each file within a batch: file_path, delivery_id, arrived_at."""
    deliveries = batch_lines.select("file_path", "delivery_id", "arrived_at").distinct()
    latest = deliveries.groupBy("file_path").agg(
        F.max_by(F.struct("delivery_id", "arrived_at"), F.struct("arrived_at", "delivery_id")).alias("d"))
    return latest.select("file_path", "d.delivery_id", "d.arrived_at")


def settled_rows(lines: DataFrame) -> DataFrame:
    """Valid lines of the given deliveries, settled, in the table's columns."""
    distinct = lines.select(*LINE_COLUMNS, "arrived_at").distinct()
    checked = distinct.withColumn("reason", reject_reason(F.col("record")))
    tx = settle(transactions_of(checked))
    return tx.select(
        "file_path", F.col("file_store").alias("store_id"), "line_no", "delivery_id", "arrived_at", "txn_id",
        "cust_id", "payment_mode", "partner_bank", "amount_paid", "bank_charge", "bank_payable",
        "customer_charge", "customer_payable", "txn_status", "run_date")


def merge_deliveries(spark: SparkSession, table_path: str, batch_lines: DataFrame) -> int:
    """Merge a batch of raw feed lines (any deliveries, any order) into the table.

    Only the run dates the batch's files are named for are read and rewritten:
    their distinct list -- at most one per calendar day -- prunes the stored
    table's partitions. Returns the number of files whose rows were replaced.
    """
    shared_dir(spark)
    run_date = date_in_name(F.col("file_path"), "POS_TXN_", ".DAT")
    incoming = newest_per_file(batch_lines).withColumn("run_date", run_date)
    named = [r["run_date"] for r in batch_lines.select(run_date.alias("run_date")).distinct().collect()]
    days = [d for d in named if d is not None]
    in_batch_days = F.col("run_date").isin(days)
    if len(days) < len(named):
        in_batch_days = in_batch_days | F.col("run_date").isNull()
    stored = read_settled(spark, table_path).where(in_batch_days)
    current = stored.select("file_path", "delivery_id", "arrived_at").distinct().alias("s")
    i = incoming.alias("i")
    newer = (i.join(current, F.col("i.file_path") == F.col("s.file_path"), "left")
             .where(F.col("s.delivery_id").isNull()
                    | (F.struct("i.arrived_at", "i.delivery_id") > F.struct("s.arrived_at", "s.delivery_id")))
             .select(F.col("i.file_path").alias("file_path"), F.col("i.delivery_id").alias("delivery_id"),
                     F.col("i.arrived_at").alias("arrived_at"), F.col("i.run_date").alias("run_date")))
    winners = newer.checkpoint(eager=True)
    replaced = winners.count()
    if replaced == 0:
        return 0
    fresh = settled_rows(batch_lines.join(winners.select("delivery_id"), "delivery_id", "left_semi"))
    touched = winners.select("run_date").distinct()
    kept = (stored.join(touched, stored.run_date.eqNullSafe(touched.run_date), "left_semi")
            .join(winners.select("file_path"), "file_path", "left_anti"))
    files = winners.withColumn("store_id", parent_folder(F.col("file_path")))
    new_days = (kept.select(*SETTLED_COLUMNS).unionByName(fresh.select(*SETTLED_COLUMNS))
                .unionByName(files, allowMissingColumns=True))
    # Materialise the new content of the touched days before their files are replaced.
    staged = new_days.checkpoint(eager=True)
    write_days(staged, table_path)
    return replaced


def settled_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored table in its published columns."""
    return read_settled(spark, table_path).where("amount_paid IS NOT NULL").select(*PUBLISHED_COLUMNS)


__all__ = ["merge_deliveries", "read_settled", "settled_table", "newest_per_file", "settled_rows",
           "parent_folder"]
