"""Reports over the settled POS feed, one function per report.

Each takes ``(spark, tables_dir)`` and returns a DataFrame; see
:mod:`posledger.operators.reports` and :mod:`posledger.operators.deliveries`
for what each computes.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posledger.operators import deliveries as dl
from posledger.operators import reports as rp
from posledger.plans.common import feed_lines, settled_transactions
from posledger.sources.feed import feed_rejects, line_tasks, scan_feed

# The reporting period the feed covers.
PERIOD_START = date(2026, 1, 1)
PERIOD_END = date(2026, 3, 31)


def customer_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: visits, stores, amount, customer charges, first and last seen."""
    return rp.customer_spend(settled_transactions(spark, tables_dir))


def top_customers(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ten best identified customers of each store by amount paid."""
    return rp.top_customers(settled_transactions(spark, tables_dir), n)


def hourly_store_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions, amount and kiosk use per store, date and hour, for staffing."""
    return rp.hourly_store_sales(settled_transactions(spark, tables_dir))


def terminal_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions, amount and cash use per store and terminal."""
    return rp.terminal_summary(settled_transactions(spark, tables_dir))


def mode_bank_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount by store, payment mode and bank with subtotals and a grand total."""
    return rp.mode_bank_rollup(settled_transactions(spark, tables_dir))


def store_running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily amount per store with running total and seven-day moving sum."""
    return rp.store_running_totals(settled_transactions(spark, tables_dir))


def store_day_over_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily amount per store against the same weekday a week earlier."""
    return rp.store_day_over_day(settled_transactions(spark, tables_dir))


def store_payment_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly share of each payment mode in a store's amount paid."""
    return rp.store_payment_mix(settled_transactions(spark, tables_dir))


def kiosk_weekly_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly share of self-service kiosk transactions per store."""
    return rp.kiosk_weekly_share(settled_transactions(spark, tables_dir))


def customer_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly retention of customers by the week they were first seen."""
    return rp.customer_cohorts(settled_transactions(spark, tables_dir))


def duplicate_txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction ids occurring on several lines of one store's run date."""
    return rp.duplicate_txns(settled_transactions(spark, tables_dir))


def late_txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions carried by a file of a later run date, per store and date."""
    return rp.late_txns(settled_transactions(spark, tables_dir))


def billed_paid_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose billed and paid amounts differ."""
    return rp.billed_paid_mismatch(settled_transactions(spark, tables_dir))


def mode_bank_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions whose payment mode and partner bank disagree."""
    return rp.mode_bank_conflicts(settled_transactions(spark, tables_dir))


def daily_distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct identified customers per store day."""
    return rp.daily_distinct_customers(settled_transactions(spark, tables_dir))


def approx_daily_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct identified customers per store day."""
    return rp.approx_daily_customers(settled_transactions(spark, tables_dir))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of amount paid per store and payment mode."""
    return rp.approx_amount_quantiles(settled_transactions(spark, tables_dir))


def audit_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A reproducible 1 % sample of settled transactions per store and bank."""
    return rp.audit_sample(settled_transactions(spark, tables_dir), fraction, seed, line_tasks(feed_lines(spark, tables_dir)))


def status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions, amount and bank charges per store, run date and status."""
    return rp.status_summary(settled_transactions(spark, tables_dir))


def failed_charge_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charges levied on FAILED transactions per store, bank and month."""
    return rp.failed_charge_exposure(settled_transactions(spark, tables_dir))


def monthly_bank_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bank charges per partner bank and month, routed transactions only."""
    return rp.monthly_bank_charges(settled_transactions(spark, tables_dir))


def bank_file_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailer totals of each bank extract."""
    return rp.bank_file_totals(settled_transactions(spark, tables_dir))


def file_control_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Control totals per feed delivery."""
    return dl.file_control_totals(feed_lines(spark, tables_dir))


def redelivery_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines changed between the two latest deliveries of a redelivered file."""
    return dl.redelivery_changes(feed_lines(spark, tables_dir))


def delivery_lag_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late feed files land and how often they are delivered again, per store."""
    return dl.delivery_lag_summary(feed_lines(spark, tables_dir))


def missing_store_days(spark: SparkSession, tables_dir: str,
                       first_day: date = PERIOD_START, last_day: date = PERIOD_END) -> DataFrame:
    """Store days in the reporting period without a delivered feed file."""
    return rp.store_days_missing(dl.delivered_store_days(feed_lines(spark, tables_dir)), first_day, last_day)


def feed_preview(spark: SparkSession, tables_dir: str,
                 file_path: str = "pos/STR001/POS_TXN_20260105.DAT", n: int = 20) -> DataFrame:
    """The first ``n`` valid current transactions of one feed file, in line order."""
    lines = feed_lines(spark, tables_dir).where(F.col("file_path") == file_path)
    return (scan_feed(lines).orderBy("line_no").limit(n)
            .select("line_no", "txn_id", "amount_paid", "payment_mode"))


def store_sales_forecast(spark: SparkSession, tables_dir: str, horizon: int = 14) -> DataFrame:
    """Each store's daily amount paid forecast for the next fourteen days."""
    return rp.store_sales_forecast(settled_transactions(spark, tables_dir), horizon)


def payment_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions with an unusual amount for their store, terminal and hour."""
    return rp.payment_anomalies(settled_transactions(spark, tables_dir))


def terminal_failure_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of FAILED transactions per store, terminal and day, with what was still charged."""
    return rp.terminal_failure_rate(settled_transactions(spark, tables_dir))


def quarantine_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected current feed lines per store, week and reason, with the files they came from."""
    return rp.quarantine_trend(feed_rejects(feed_lines(spark, tables_dir)))


def bank_payout_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bank payable and charges per partner bank and run date, with running totals."""
    return rp.bank_payout_schedule(settled_transactions(spark, tables_dir))


def closed_day_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store days whose totals moved after the day's file was first delivered."""
    return dl.closed_day_drift(feed_lines(spark, tables_dir))


def customer_store_switching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer and month: stores visited, primary store and its share, and switches."""
    return rp.customer_store_switching(settled_transactions(spark, tables_dir))


def currency_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settled transactions in a currency other than INR, per store, run date and code."""
    return rp.currency_exposure(settled_transactions(spark, tables_dir))


def double_send_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions sent twice by a terminal and what their second copy was charged."""
    return dl.double_send_exposure(feed_lines(spark, tables_dir))


def terminal_kiosk_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each terminal's weekly share of its store's transactions and amount."""
    return rp.terminal_kiosk_mix(settled_transactions(spark, tables_dir))
