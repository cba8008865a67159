"""Reports on small made-up transactions where the expected rows are easy to state."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from posledger.operators.reports import customer_store_switching

TX_SCHEMA = "cust_id STRING, store_id STRING, txn_timestamp TIMESTAMP_NTZ, amount_paid DECIMAL(9,2)"


def tx(cust, store, day, amount):
    return (cust, store, dt.datetime(2026, day[0], day[1], 12, 0, 0), Decimal(amount))


def test_customer_store_switching(spark):
    rows = [
        # Made-up customers. January: STR002 leads; February: a tie goes to the smaller id.
        tx("CUST20001", "STR001", (1, 5), "100.00"), tx("CUST20001", "STR002", (1, 9), "300.00"),
        tx("CUST20001", "STR003", (2, 3), "50.00"), tx("CUST20001", "STR001", (2, 4), "50.00"),
        # March: stays with STR001.
        tx("CUST20001", "STR001", (3, 1), "10.00"),
        # The walk-in code and a missing customer are not reported.
        tx("CUST10000", "STR001", (1, 5), "999.00"), tx(None, "STR001", (1, 5), "999.00"),
    ]
    df = spark.createDataFrame(rows, TX_SCHEMA)
    got = [(r["cust_id"], r["month"], r["stores"], r["total_amount"], r["primary_store"], r["primary_share"],
            r["switched_from"]) for r in customer_store_switching(df).orderBy("month").collect()]
    assert got == [
        ("CUST20001", dt.date(2026, 1, 1), 2, Decimal("400.00"), "STR002", 0.75, None),
        ("CUST20001", dt.date(2026, 2, 1), 2, Decimal("100.00"), "STR001", 0.5, "STR002"),
        ("CUST20001", dt.date(2026, 3, 1), 1, Decimal("10.00"), "STR001", 1.0, None),
    ]


def test_the_lines_of_one_large_file_spread_over_tasks(spark):
    from pyspark.sql import functions as F

    from feed_rows import FEED_SCHEMA, delivery, feed_path, feed_record
    from posledger.sources.feed import current_lines

    rows = delivery(feed_path(), 1, dt.datetime(2026, 1, 6), [feed_record(txn=f"TXN{i:06d}") for i in range(400)])
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        tasks = current_lines(spark.createDataFrame(rows + rows[:50], FEED_SCHEMA)).groupBy(F.spark_partition_id()).count().collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(r["count"] for r in tasks) == 400 and max(r["count"] for r in tasks) < 100


def test_a_longer_feed_takes_more_tasks_not_larger_ones(spark, monkeypatch):
    from pyspark.sql import functions as F

    from feed_rows import FEED_SCHEMA, delivery, feed_path, feed_record
    from posledger.sources import feed

    monkeypatch.setattr(feed, "TASK_LINES", 50, raising=False)
    rows = delivery(feed_path(), 1, dt.datetime(2026, 1, 6), [feed_record(txn=f"TXN{i:06d}") for i in range(4000)])
    tasks = feed.current_lines(spark.createDataFrame(rows, FEED_SCHEMA)).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in tasks) == 4000 and max(r["count"] for r in tasks) < 150


def test_double_sends_are_consecutive_identical_lines_not_stored_copies(spark):
    from feed_rows import FEED_SCHEMA, delivery, feed_path, feed_record
    from posledger.operators.deliveries import double_send_exposure

    sent_twice = feed_record(txn="TXN000001", amount="000100.00")
    rows = delivery(feed_path("STR001", "20260105"), 1, dt.datetime(2026, 1, 6, 1),
                    [sent_twice, sent_twice, feed_record(txn="TXN000002"), feed_record(txn="TXN000003")])
    stored_twice = rows[3]
    got = double_send_exposure(spark.createDataFrame(rows + [stored_twice], FEED_SCHEMA)).collect()
    assert [(r["store_id"], r["month"], r["double_sends"], r["total_amount"], r["total_bank_charge"])
            for r in got] == [("STR001", dt.date(2026, 1, 1), 1, Decimal("100.00"), Decimal("2.50"))]


def feed(spark, deliveries):
    from feed_rows import FEED_SCHEMA
    return spark.createDataFrame([row for d in deliveries for row in d], FEED_SCHEMA)


def test_missing_store_days_count_a_file_of_only_bad_lines_as_delivered(spark):
    from feed_rows import delivery, feed_path, feed_record
    from posledger.operators.deliveries import delivered_store_days
    from posledger.operators.reports import store_days_missing

    t = dt.datetime(2026, 1, 2, 1)
    lines = feed(spark, [
        delivery(feed_path("STR001", "20260101"), 1, t, [feed_record()]),
        delivery(feed_path("STR001", "20260103"), 2, t, [""]),  # a made-up file holding one blank line
        delivery(feed_path("STR002", "20260102"), 3, t, [feed_record(store="STR002")]),
    ])
    got = sorted((r["store_id"], r["run_date"]) for r in
                 store_days_missing(delivered_store_days(lines), dt.date(2026, 1, 1), dt.date(2026, 1, 3)).collect())
    assert got == [("STR001", dt.date(2026, 1, 2)), ("STR002", dt.date(2026, 1, 1)), ("STR002", dt.date(2026, 1, 3))]


def test_late_transactions_and_conflict_priority(spark):
    from feed_rows import delivery, feed_path, feed_record
    from posledger.operators.reports import late_txns, mode_bank_conflicts
    from posledger.operators.settlement import settle
    from posledger.sources.feed import feed_transactions

    t = dt.datetime(2026, 1, 6, 1)
    lines = feed(spark, [delivery(feed_path("STR001", "20260105"), 1, t, [
        feed_record(txn_date="2026-01-04", txn="TXN000001", amount="000010.00"),
        feed_record(txn_date="2026-01-03", txn="TXN000002", amount="000020.00"),
        feed_record(txn="TXN000003", mode="CASH", bank="HDFC"),
        feed_record(txn="TXN000004", mode="UPI", bank="NA"),
        feed_record(txn="TXN000005", mode="WALLET", bank=""),
        feed_record(txn="TXN000006", mode="upi", bank="SBI"),
    ])])
    tx = settle(feed_transactions(lines))
    late = sorted((r["txn_date"], r["txns"], r["total_amount"], r["days_late"]) for r in late_txns(tx).collect())
    assert late == [(dt.date(2026, 1, 3), 1, Decimal("20.00"), 2), (dt.date(2026, 1, 4), 1, Decimal("10.00"), 1)]
    conflicts = sorted((r["conflict"], r["txns"]) for r in mode_bank_conflicts(tx).collect())
    # A blank bank outranks the unknown WALLET mode on the same line.
    assert conflicts == [("blank_bank", 1), ("cash_with_bank", 1), ("noncash_without_bank", 1), ("unknown_mode", 1)]


def test_duplicates_redelivery_changes_and_control_totals(spark):
    from feed_rows import delivery, feed_path, feed_record
    from posledger.operators.deliveries import file_control_totals, redelivery_changes
    from posledger.operators.reports import duplicate_txns
    from posledger.operators.settlement import settle
    from posledger.sources.feed import feed_transactions

    path = feed_path("STR001", "20260105")
    sent_twice = feed_record(txn="TXN000001", amount="000100.00")
    old = delivery(path, 1, dt.datetime(2026, 1, 6, 1), [sent_twice, sent_twice, feed_record(txn="TXN000002"),
                                                         feed_record(txn="TXN000003", status="FAILED")])
    new = delivery(path, 2, dt.datetime(2026, 1, 9, 1), [sent_twice, sent_twice,
                                                         feed_record(txn="TXN000002", amount="000001.00"), ""])
    stored_twice = new[2]
    lines = feed(spark, [old, new, [stored_twice]])

    dups = [(r["txn_id"], r["occurrences"], r["distinct_amounts"])
            for r in duplicate_txns(settle(feed_transactions(lines))).collect()]
    assert dups == [("TXN000001", 2, 1)]

    changes = sorted((r["line_no"], r["change"], r["old_delivery_id"], r["new_delivery_id"])
                     for r in redelivery_changes(lines).collect())
    assert changes == [(3, "changed", 1, 2), (4, "changed", 1, 2)]

    totals = {r["delivery_id"]: (r["lines"], r["blank_lines"], r["invalid_lines"], r["valid_lines"],
                                 r["total_amount"], r["failed_lines"], r["is_latest"])
              for r in file_control_totals(lines).collect()}
    assert totals == {1: (4, 0, 0, 4, Decimal("2200.00"), 1, False),
                      2: (4, 1, 1, 3, Decimal("201.00"), 0, True)}


def test_an_injected_outlier_is_the_one_anomaly(spark):
    from posledger.operators.reports import payment_anomalies

    # Made-up sales of one terminal in one hour, with one implausibly large amount.
    amounts = [100 + (i % 7) for i in range(30)] + [5000]
    rows = [("pos/STR001/POS_TXN_20260105.DAT", i + 1, "STR001", "T01", dt.datetime(2026, 1, 5, 10, i % 60),
             Decimal(a)) for i, a in enumerate(amounts)]
    df = spark.createDataFrame(rows, "file_path STRING, line_no BIGINT, store_id STRING, terminal_id STRING, "
                                     "txn_timestamp TIMESTAMP_NTZ, amount_paid DECIMAL(9,2)")
    got = payment_anomalies(df).collect()
    assert [(r["line_no"], r["amount_paid"]) for r in got] == [(31, Decimal("5000.00"))]
    assert got[0]["group_txns"] == 31 and got[0]["robust_z"] > 3.5
