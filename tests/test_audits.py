"""Payments tried again, missing numbers, repaired lines, restored statuses and re-read exports, on made-up rows."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from feed_rows import FEED_SCHEMA, delivery, feed_path, feed_record
from posledger.operators.audits import missing_numbers, paid_again
from posledger.plans import lake_jobs
from posledger.plans.common import feed_lines
from posledger.plans.settlement_jobs import RECOVERED_SCHEMA, exported_lines, pos_feed_scan, read_settlement, run_settlement
from posledger.sources.feed import current_lines, scan_feed, with_reject_reason

T0 = dt.datetime(2026, 1, 6, 1, 0, 0)


def test_payments_tried_again_equal_comparing_all_pairs(spark):
    draw, start = random.Random(1), dt.datetime(2026, 1, 5, 21, 0, 0)
    rows = [(i, draw.choice(["A", "B"]), draw.choice(["C1", "C2", "CUST10000", None]), draw.choice([10, 20]),
             draw.choice(["FAILED", "FAILED", "SUCCESS", "failed", None]), start + dt.timedelta(seconds=draw.choice([60, 1200, 1]) * draw.randrange(300)))
            for i in range(900)]
    rows += [(1000, "A", "C9", 10, "FAILED", start), (1001, "A", "C9", 10, "SUCCESS", start + dt.timedelta(hours=1)),
             (1002, "A", "C8", 10, "FAILED", start), (1003, "A", "C8", 10, "SUCCESS", start + dt.timedelta(hours=1, seconds=1)),
             (1004, "A", "C7", 10, "SUCCESS", start), (1005, "A", "C7", 10, "FAILED", start)]
    tx = spark.createDataFrame(rows, "line_no long, file_store string, cust_id string, amount_paid int, txn_status string, txn_timestamp timestamp_ntz")
    want = {}
    for i, store, customer, amount, status, at in rows:
        paid = [t for _, s, c, a, st, t in rows if (s, c, a, st) == (store, customer, amount, "SUCCESS") and at <= t <= at + dt.timedelta(hours=1)]
        if status == "FAILED" and customer not in (None, "CUST10000") and paid:
            want[i] = min(paid)
    got = paid_again(tx).collect()
    assert {r.line_no: r.paid_at for r in got} == want and len(got) == len(want) > 50
    assert 1000 in want and 1002 not in want and 1005 in want


def test_a_large_gap_is_one_row_and_rejected_lines_are_counted(spark):
    ids = ["TXN000003", "TXN000003", "TXN000004", "TXN900005", "TXN000000", "txn000001", "TXN00001"]
    records = [feed_record(txn=i) for i in ids] + ["", feed_record(txn="TXN000002")[:100]]
    lines = spark.createDataFrame(delivery(feed_path("STR001", "20260105"), 1, T0, records)
                                  + delivery(feed_path("STR002", "20260105"), 2, T0, [feed_record(txn="TXN000001"), ""])
                                  + delivery(feed_path("STR003", "20260105"), 3, T0, [feed_record(txn="")]), FEED_SCHEMA)
    rows = missing_numbers(with_reject_reason(current_lines(lines))).orderBy("first_missing").collect()
    assert [(r.store_id, r.first_missing, r.last_missing, r.missing, r.rejected_lines) for r in rows] == [
        ("STR001", 1, 2, 2, 2), ("STR001", 5, 900004, 900000, 2)]


def test_repaired_lines_are_settled_once_and_leave_the_quarantine(spark, work_dir):
    good = feed_record(txn="TXN000001")
    wide = feed_record(txn="TXN000003")
    records = [good, feed_record(txn="TXN000002") + " # a comment", wide[:26] + "9" + wide[26:], "STR999".join([wide[:20], "7" + wide[26:]]), "", "x" * 130]
    lines = spark.createDataFrame(delivery(feed_path("STR001", "20260105"), 1, T0, records), FEED_SCHEMA)

    def outcome(out):
        settled = sorted((r.kind, r.source_line, r.line) for r in read_settlement(spark, out).collect())
        return settled, sorted(r.line_no for r in spark.read.parquet(out.quarantine).collect())
    first, rejected = outcome(run_settlement(spark, lines, f"{work_dir}/s", "2026-01-05"))
    assert {line for _, line, _ in first} == {1} and rejected == [2, 3, 4, 5, 6]
    for _ in range(2):
        again, rejected = outcome(run_settlement(spark, lines, f"{work_dir}/s", "2026-01-05", repair=True))
        assert [line for kind, line, _ in again if kind == "lake"] == [1, 2, 3] and rejected == [4, 5, 6]
        assert set(first) < set(again)
    ledger = spark.read.schema(RECOVERED_SCHEMA).parquet(f"{work_dir}/s/recovered").collect()
    assert sorted((r.line_no, r.repair, r.delivered == records[r.line_no - 1]) for r in ledger) == [(2, "comment", True), (3, "store_id", True)]


def test_restoring_statuses_leaves_untouched_days_byte_identical(spark, tiny, work_dir):
    def files():
        return {os.path.join(at, n): open(os.path.join(at, n), "rb").read() for at, _, names in os.walk(f"{work_dir}/silver") for n in names if n.endswith("parquet")}
    lake_jobs.run_silver(spark, lake_jobs.bronze_table(spark, tiny), work_dir)
    before = files()
    once = lake_jobs.repair_status(spark, work_dir).orderBy("source_file", "_row_id").collect()
    after = files()
    kept, changed = before.keys() & after.keys(), before.keys() - after.keys()
    assert kept and changed and all(before[name] == after[name] for name in kept)
    assert {name.split("run_date=")[1][:7] for name in changed} == {"2026-01"}
    assert lake_jobs.repair_status(spark, work_dir).orderBy("source_file", "_row_id").collect() == once and files() == after


def test_an_export_can_be_scanned_in_the_same_plan(spark, tiny):
    scanned = pos_feed_scan(spark, tiny)
    exported = exported_lines(scanned).select("file_path", F.lit(1).cast("long").alias("delivery_id"),
                                              F.lit(T0).alias("arrived_at"), "line_no", F.col("line").alias("record"))
    again = scan_feed(exported)
    assert again.exceptAll(scanned).isEmpty() and scanned.exceptAll(again).isEmpty()
    assert feed_lines(spark, tiny).count() > scanned.count() > 0
