"""What customers and banks are sent besides the extracts: monthly statements and corrections."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posledger.operators import deliveries
from posledger.operators.settlement import settle
from posledger.operators.statements import statement_entries
from posledger.plans.common import both_feeds, feed_lines
from posledger.session import new_work_dir
from posledger.sinks.layers import KEEP_SPACES, write_days
from posledger.sources.feed import feed_transactions

STATEMENT_COLUMNS = {
    "cust_id": "STRING", "month": "DATE", "entry_no": "BIGINT", "file_path": "STRING", "line_no": "BIGINT", "txn_at": "TIMESTAMP_NTZ",
    "store_id": "STRING", "txn_id": "STRING", "payment_mode": "STRING", "txn_status": "STRING", "amount_paid": "DECIMAL(9,2)",
    "customer_charge": "DECIMAL(9,2)", "charge_to_date": "DECIMAL(19,2)",
}
CORRECTION_COLUMNS = {
    "partner_bank": "STRING", "store_id": "STRING", "run_date": "DATE", "file_path": "STRING", "line_no": "BIGINT", "change": "STRING",
    "old_payable": "DECIMAL(9,2)", "new_payable": "DECIMAL(9,2)", "difference": "DECIMAL(9,2)",
}


def _read(spark: SparkSession, path: str, fmt: str, columns: dict[str, str], **options: str) -> DataFrame:
    schema = ", ".join(f"{name} {kind}" for name, kind in columns.items())
    return spark.read.schema(schema).options(**options).format(fmt).load(path).select(*columns)


def write_statements(spark: SparkSession, lines: DataFrame, path: str, month: date | None = None) -> DataFrame:
    """Write the statements of all months, or of one alone, and return all that are stored.

    Each month has its own folder. Tasks hold whole statements, so a customer's entries stand
    together and in order without another shuffle. With a ``month`` (its first day),
    only the files named for it are read and only its folder is replaced, even by nothing.
    """
    if month:
        lines = lines.where(F.col("file_path").rlike(f"POS_TXN_{month:%Y%m}[0-9]{{2}}\\.DAT$"))
    entries = statement_entries(settle(feed_transactions(lines))).sortWithinPartitions("month", "cust_id", "entry_no")
    if month:
        entries.drop("month").write.mode("overwrite").parquet(f"{path}/month={month:%Y-%m}-01")
    else:
        entries.write.mode("overwrite").partitionBy("month").parquet(path)
    return _read(spark, path, "parquet", STATEMENT_COLUMNS)


def customer_statements(spark: SparkSession, tables_dir: str, dst: str | None = None) -> DataFrame:
    """Write every customer's monthly statements from both feeds; return their entries."""
    return write_statements(spark, both_feeds(spark, tables_dir), dst or new_work_dir(spark, "statements"))


def write_corrections(spark: SparkSession, lines: DataFrame, path: str) -> DataFrame:
    """Write what each bank must correct as headed CSV, one folder per bank, and return it as written.

    A folder holds a single file unless the bank's corrections outgrow one task.
    """
    write_days(deliveries.bank_corrections(lines), path, "csv", "partner_bank", {**KEEP_SPACES, "header": "true"}, replace_all=True)
    return _read(spark, path, "csv", {**CORRECTION_COLUMNS}, header="true", **KEEP_SPACES)


def bank_corrections(spark: SparkSession, tables_dir: str, dst: str | None = None) -> DataFrame:
    """Write the corrections that files delivered again cause for each bank; return them."""
    return write_corrections(spark, feed_lines(spark, tables_dir), dst or new_work_dir(spark, "corrections"))
