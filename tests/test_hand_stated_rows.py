"""Reports on rows made up for these tests, with the expected result stated by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from posledger.functions.dates import parse_timestamp
from posledger.operators.reconcile import pair_sides
from posledger.operators.reports import audit_sample, customer_store_switching, payment_anomalies, store_sales_forecast

TX = ("file_path string, line_no long, store_id string, terminal_id string, cust_id string, "
      "txn_timestamp timestamp_ntz, amount_paid decimal(9,2)")


def made(spark, rows):
    return spark.createDataFrame([("f", i, *r) for i, r in enumerate(rows)], TX)


def test_second_60_is_no_time(spark):
    times = spark.createDataFrame([("23:59:60",), ("23:59:59",)], "t string")
    got = [r[0] for r in times.select(parse_timestamp(F.lit("2026-01-01"), F.col("t"))).collect()]
    assert got == [None, dt.datetime(2026, 1, 1, 23, 59, 59)]


def test_outliers_with_a_blank_terminal_and_in_a_small_group_are_flagged(spark):
    at = dt.datetime(2026, 1, 5, 10)
    usual = [("S1", t, "C", at, Decimal(100 + i % 7)) for t in ("T01", None) for i in range(40)]
    small = [("S1", "T02", "C", at, Decimal(100 + i)) for i in range(4)]
    rows = [*usual, ("S1", None, "C", at, Decimal(1500)), *small, ("S1", "T02", "C", at, Decimal(1600))]
    got = payment_anomalies(made(spark, rows)).collect()
    assert sorted((r.terminal_id or "", r.amount_paid) for r in got) == [("", Decimal(1500)), ("T02", Decimal(1600))]


def test_a_switch_needs_a_visit_in_the_month_before(spark):
    rows = [("S1", "T01", "CUST10001", dt.datetime(2026, 1, 5), Decimal(10)),
            ("S2", "T01", "CUST10001", dt.datetime(2026, 3, 5), Decimal(10)),
            ("S1", "T01", "CUST10002", dt.datetime(2026, 2, 5), Decimal(10)),
            ("S2", "T01", "CUST10002", dt.datetime(2026, 3, 5), Decimal(10))]
    got = {(r.cust_id, r.month.month): r.switched_from for r in customer_store_switching(made(spark, rows)).collect()}
    assert got == {("CUST10001", 1): None, ("CUST10001", 3): None, ("CUST10002", 2): None, ("CUST10002", 3): "S1"}


def test_old_sales_days_count_in_the_forecast(spark):
    """The only Monday lies ten weeks before the last day."""
    last = dt.datetime(2026, 3, 17)
    rows = [("S1", "T01", "C", last - dt.timedelta(days=71), Decimal(700)), ("S1", "T01", "C", last, Decimal(100))]
    got = {r.forecast_date: r for r in store_sales_forecast(made(spark, rows)).collect()}
    monday = got[dt.date(2026, 3, 23)]
    assert (monday.method, monday.forecast_amount) == ("weekday_mean", Decimal("700.00"))


def test_reconciliation_keeps_the_values_of_one_row_together(spark):
    key = ("S1", dt.date(2026, 1, 1), None)
    columns = "store_id string, run_date date, txn_id string, partner_bank string, amount_paid decimal(9,2), bank_payable decimal(9,2)"
    lake = spark.createDataFrame([(*key, "HDFC", Decimal(900), Decimal(922)), (*key, "SBI", Decimal(100), Decimal(102))], columns)
    bank = spark.createDataFrame([], columns + ", bank_charge decimal(9,2)")
    row = pair_sides(lake, bank).first()
    assert (row.status, row.lake_bank, row.lake_amount) == ("missing_at_bank", "SBI", Decimal(100))


def test_every_stratum_gives_its_share_of_the_audit_sample(spark):
    sizes = {"S1": 1000, "S2": 151, "S3": 49}
    rows = spark.createDataFrame([("f", i, s, None, Decimal(1)) for s, n in sizes.items() for i in range(n)],
                                 "file_path string, line_no long, store_id string, partner_bank string, amount_paid decimal(9,2)")
    for seed in (4, 17):
        got = {r.store_id: r["count"] for r in audit_sample(rows, seed=seed).groupBy("store_id").count().collect()}
        assert got == {"S1": 10, "S2": 2}
