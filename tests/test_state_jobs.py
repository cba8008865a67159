"""Stored tables kept up to date: re-applying work changes nothing, newer wins."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from feed_rows import FEED_SCHEMA, delivery, feed_path, feed_record
from posledger.operators.settlement import settle
from posledger.plans.common import feed_lines
from posledger.plans.state_jobs import build_store_day_sales, merge_run_into_store_days, store_day_sales
from posledger.sinks.settled_table import merge_deliveries, settled_table
from posledger.sources.feed import feed_transactions

T0 = dt.datetime(2026, 1, 6, 1, 0, 0)


def rows_of(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_merging_the_same_run_date_twice_does_not_double_it(spark, tiny, work_dir):
    day = dt.date(2026, 3, 15)
    tx = settle(feed_transactions(feed_lines(spark, tiny)))
    path = f"{work_dir}/store_days"
    build_store_day_sales(tx.where(F.col("run_date") != F.lit(day)), path)
    merge_run_into_store_days(path, tx, day)
    once = rows_of(store_day_sales(spark, path))
    merge_run_into_store_days(path, tx, day)
    twice = rows_of(store_day_sales(spark, path))
    assert once == twice
    full = f"{work_dir}/store_days_full"
    build_store_day_sales(tx, full)
    assert once == rows_of(store_day_sales(spark, full))


def test_reapplying_or_replaying_an_older_delivery_changes_nothing(spark, work_dir):
    path = feed_path("STR001", "20260105")
    old = delivery(path, 1, T0, [feed_record(txn="TXN000001"), feed_record(txn="TXN000002")])
    new = delivery(path, 2, T0 + dt.timedelta(days=2), [feed_record(txn="TXN000001", amount="000500.00")])
    table = f"{work_dir}/settled"
    merge_deliveries(spark, table, spark.createDataFrame(old, FEED_SCHEMA))
    assert settled_table(spark, table).count() == 2
    merge_deliveries(spark, table, spark.createDataFrame(new, FEED_SCHEMA))
    after_new = rows_of(settled_table(spark, table))
    assert len(after_new) == 1
    assert merge_deliveries(spark, table, spark.createDataFrame(new, FEED_SCHEMA)) == 0
    assert merge_deliveries(spark, table, spark.createDataFrame(old, FEED_SCHEMA)) == 0
    assert rows_of(settled_table(spark, table)) == after_new


def test_closed_day_drift_counts_late_lines_and_corrections(spark):
    from decimal import Decimal

    from posledger.operators.deliveries import closed_day_drift

    day5, day6 = feed_path("STR001", "20260105"), feed_path("STR001", "20260106")
    first5 = delivery(day5, 1, T0, [feed_record(txn="TXN000001", amount="000100.00"),
                                   feed_record(txn="TXN000002", amount="000200.00")])
    # The file is delivered again with a corrected amount.
    again5 = delivery(day5, 2, T0 + dt.timedelta(days=3), [feed_record(txn="TXN000001", amount="000100.00"),
                                                         feed_record(txn="TXN000002", amount="000250.00")])
    # The next day's file carries a late sale of the 5th.
    first6 = delivery(day6, 3, T0 + dt.timedelta(days=1), [
        feed_record(txn_date="2026-01-06", txn="TXN000001", amount="000010.00"),
        feed_record(txn_date="2026-01-05", txn="TXN000002", amount="000005.00")])
    rows = closed_day_drift(spark.createDataFrame(first5 + again5 + first6, FEED_SCHEMA)).collect()
    got = [(r["store_id"], r["txn_date"], r["closed_txns"], r["closed_amount"], r["final_txns"],
            r["final_amount"], r["txn_change"], r["amount_change"]) for r in rows]
    assert got == [("STR001", dt.date(2026, 1, 5), 2, Decimal("300.00"), 3, Decimal("355.00"), 1, Decimal("55.00"))]


def test_a_file_without_a_date_in_its_name_is_still_replaced(spark, work_dir):
    # A made-up file name without the run date the feed normally carries.
    path = "pos/STR001/POS_TXN_UNDATED.DAT"
    table = f"{work_dir}/settled"
    merge_deliveries(spark, table, spark.createDataFrame(
        delivery(path, 1, T0, [feed_record(txn="TXN000001"), feed_record(txn="TXN000002")]), FEED_SCHEMA))
    merge_deliveries(spark, table, spark.createDataFrame(
        delivery(path, 2, T0 + dt.timedelta(days=1), [feed_record(txn="TXN000003")]), FEED_SCHEMA))
    rows = settled_table(spark, table).collect()
    assert [(r["run_date"], r["delivery_id"], r["txn_id"]) for r in rows] == [(None, 2, "TXN000003")]


def test_merging_a_corrected_run_date_replaces_what_it_added(spark, work_dir):
    path, day = feed_path("STR001", "20260105"), dt.date(2026, 1, 5)
    for amount in ("000100.00", "000900.00"):
        lines = delivery(path, 1, T0, [feed_record(txn="TXN000001", amount=amount)])
        merge_run_into_store_days(f"{work_dir}/sales", settle(feed_transactions(spark.createDataFrame(lines, FEED_SCHEMA))), day)
    assert [(r.txns, str(r.total_amount)) for r in store_day_sales(spark, f"{work_dir}/sales").collect()] == [(1, "900.00")]


def test_a_delivery_without_valid_lines_empties_its_file_for_good(spark, work_dir):
    path, table = feed_path("STR001", "20260105"), f"{work_dir}/settled"
    other = delivery(feed_path("STR002", "20260105"), 9, T0, [feed_record(txn="TXN000009")])
    first = delivery(path, 1, T0, [feed_record(txn="TXN000001")])
    late = delivery(path, 2, T0 + dt.timedelta(days=1), [feed_record(txn="TXN000002")])
    blank = delivery(path, 3, T0 + dt.timedelta(days=2), [" " * 120])
    for lines, replaced in ((other, 1), (first, 1), (blank, 1), (late, 0)):
        assert merge_deliveries(spark, table, spark.createDataFrame(lines, FEED_SCHEMA)) == replaced
    assert [r.txn_id for r in settled_table(spark, table).collect()] == ["TXN000009"]
