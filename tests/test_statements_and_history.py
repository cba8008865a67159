"""Purchases, statements, corrections, profiles and line histories, on made-up rows."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

from pyspark.sql import functions as F

from feed_rows import FEED_SCHEMA, delivery, feed_path, feed_record
from posledger.operators.audits import purchases_per_day
from posledger.operators.profile import profile_columns
from posledger.plans.statement_jobs import write_corrections, write_statements
from posledger.sinks.line_history import add_deliveries, settled_versions
from posledger.sources.feed import feed_transactions

T0 = dt.datetime(2026, 1, 6, 1, 0, 0)
HOUR = dt.timedelta(hours=1)


def test_purchases_equal_walking_through_each_customers_attempts(spark):
    draw, start = random.Random(2), dt.datetime(2026, 1, 5, 12, 0, 0)
    rows = [(draw.choice("AB"), draw.choice(["C1", "C2", "C3", "CUST10000", None]), draw.choice([10, 20, 30]),
             draw.choice(["FAILED", "SUCCESS", "failed", None]), start + dt.timedelta(seconds=draw.choice([1800, 600]) * draw.randrange(250)))
            for _ in range(500)]
    rows += [("A", "C7", 10, "FAILED", start), ("A", "C7", 10, "SUCCESS", start + HOUR),
             ("A", "C8", 10, "FAILED", start), ("A", "C8", 10, "SUCCESS", start + HOUR + dt.timedelta(seconds=1))]
    tx = spark.createDataFrame(rows, "file_store string, cust_id string, amount_paid int, txn_status string, txn_timestamp timestamp_ntz")
    purchases = []
    attempts = sorted(((r[:3], r[4], r[3]) for r in rows if r[1] not in (None, "CUST10000") and r[3] in ("FAILED", "SUCCESS")))
    for key, at, status in attempts:
        if not purchases or purchases[-1]["key"] != key or at - purchases[-1]["last"] > HOUR:
            purchases.append({"key": key, "first": at, "statuses": set()})
        purchases[-1]["last"] = at
        purchases[-1]["statuses"].add(status)
    want = {}
    for p in purchases:
        day = want.setdefault((p["key"][0], p["first"].date()), [0, 0, 0, 0, 0, 0])
        kind = 2 if len(p["statuses"]) == 2 else 3 if p["statuses"] == {"FAILED"} else 1
        day[0] += 1
        day[kind] += 1
        if kind > 1:
            day[kind + 2] += p["key"][2]
    got = {(r.store_id, r.start_date): [int(x) for x in r[2:]] for r in purchases_per_day(tx).collect()}
    assert got == want and all(sum(day[i] for day in want.values()) for i in range(6))


def test_writing_a_months_statements_again_replaces_only_that_month(spark, work_dir):
    def lines(*records):
        return spark.createDataFrame([row for day, number, record in records for row in delivery(feed_path("STR001", day), number, T0, [record])],
                                     FEED_SCHEMA)
    january, february = ("20260131", 1, feed_record(txn_date="2026-01-31")), ("20260201", 2, feed_record(txn_date="2026-01-31", txn_time="23:00:00"))
    first = write_statements(spark, lines(january, february, ("20260202", 3, feed_record(amount="000100.00"))), work_dir).collect()
    assert sorted((r.month.month, r.entry_no, r.amount_paid) for r in first) == [(1, 1, 1000), (2, 1, 100), (2, 2, 1000)]
    walk_in = ("20260201", 4, feed_record(cust="CUST10000"))
    again = write_statements(spark, lines(walk_in, ("20260131", 5, feed_record(amount="000007.00"))), work_dir, dt.date(2026, 2, 1)).collect()
    assert [(r.month.month, r.amount_paid) for r in again] == [(1, 1000)]


def test_stored_statements_hold_each_customers_entries_together_and_in_order(spark, tiny, work_dir):
    lines = spark.read.parquet(f"{tiny}/pos_feed_lines.parquet")
    write_statements(spark, lines, work_dir)
    for folder in os.listdir(work_dir):
        if folder.startswith("month="):
            seen = set()
            for name in sorted(n for n in os.listdir(f"{work_dir}/{folder}") if n.endswith(".parquet")):
                rows = spark.read.parquet(f"{work_dir}/{folder}/{name}").select("cust_id", "entry_no").coalesce(1).collect()
                customers = {r.cust_id for r in rows}
                assert rows == sorted(rows) and not customers & seen
                seen |= customers
            assert seen


def test_corrections_stand_in_one_file_per_bank(spark, work_dir):
    path = feed_path()
    old = [feed_record(txn="TXN000001"), feed_record(txn="TXN000002"), feed_record(txn="TXN000003"), feed_record(txn="TXN000004", bank="")]
    new = [old[0], feed_record(txn="TXN000002", bank="ICICI"), feed_record(txn="TXN000003", amount="000010.00"), feed_record(txn="TXN000004", mode="CASH"),
           feed_record(txn="TXN000005")]
    between = [feed_record(txn="TXN000009")]
    lines = spark.createDataFrame(delivery(path, 1, T0, old) * 2 + delivery(path, 2, T0 + HOUR, between) + delivery(path, 3, T0 + 2 * HOUR, new)
                                  + delivery(feed_path("STR002"), 4, T0, old), FEED_SCHEMA)
    got = {(r.line_no, r.partner_bank): (r.change, r.old_payable, r.new_payable, r.difference) for r in write_corrections(spark, lines, work_dir).collect()}
    whole, ten = Decimal("1025.00"), Decimal("10.25")
    assert got == {(2, "HDFC"): ("withdrawn", whole, None, -whole), (2, "ICICI"): ("added", None, whole, whole),
                   (3, "HDFC"): ("altered", whole, ten, ten - whole), (4, None): ("withdrawn", whole, None, -whole),
                   (5, "HDFC"): ("added", None, whole, whole)}
    folders = [f for f in os.listdir(work_dir) if f.startswith("partner_bank=")]
    assert len(folders) == 3 and all(len([n for n in os.listdir(f"{work_dir}/{f}") if n.endswith(".csv")]) == 1 for f in folders)


def test_a_profile_orders_money_by_amount_and_breaks_ties_by_the_least_value(spark):
    rows = [(1, "b", Decimal("9.50")), (1, "B", Decimal("10.00")), (1, None, Decimal("10.00")), (1, "b", Decimal("9.50")), (1, "B", None), (2, None, None)]
    df = spark.createDataFrame(rows, "part int, name string, amount decimal(9,2)")
    got = {(r.part, r.column_name): tuple(r[2:]) for r in profile_columns(df, ["name", "amount"], F.col("part")).collect()}
    assert got == {(1, "name"): (5, 1, 2, "B", "b", "B", 2), (1, "amount"): (5, 1, 2, "9.50", "10.00", "9.50", 2),
                   (2, "name"): (1, 1, 0, None, None, None, 0), (2, "amount"): (1, 1, 0, None, None, None, 0)}


def test_adding_deliveries_one_by_one_gives_the_history_of_all_at_once(spark, work_dir):
    a, b, bad = feed_record(txn="TXN000001"), feed_record(txn="TXN000002"), "too short"
    path, other = feed_path(), feed_path("STR002", "20260106")
    steps = [delivery(path, 1, T0, [a, b, a]) + delivery(other, 7, T0, [a]), delivery(path, 2, T0 + HOUR, [a, a]), delivery(path, 3, T0 + 2 * HOUR, [bad, a, a]),
             delivery(path, 5, T0 + 3 * HOUR, [b]), delivery(path, 6, T0 + 3 * HOUR, [a, bad]), delivery(path, 8, T0 + 4 * HOUR, [bad]),
             delivery(path, 9, T0 + 5 * HOUR, [a])]

    def table(rows):
        return spark.createDataFrame(rows, FEED_SCHEMA)

    def stored(name, at=None):
        return sorted((r.file_path, r.line_no, r.valid_from, r.valid_to or dt.datetime.max, r.txn_id) for r in settled_versions(spark, f"{work_dir}/{name}", at).collect())
    everything = table([row for step in steps for row in step])
    assert add_deliveries(spark, f"{work_dir}/whole", everything) == 8
    for step in steps:
        assert add_deliveries(spark, f"{work_dir}/steps", table(step)) > 0
    assert add_deliveries(spark, f"{work_dir}/steps", everything) == 0
    assert stored("steps") == stored("whole")
    assert [(r[1], (r[2] - T0) // HOUR, r[3]) for r in stored("whole") if r[0] == path and r[1] == 1] == [
        (1, 0, T0 + 2 * HOUR), (1, 3, T0 + 4 * HOUR), (1, 5, dt.datetime.max)]
    then = feed_transactions(table(steps[0] + steps[1])).select("file_path", "line_no", "txn_id").collect()
    assert [(r[0], r[1], r[4]) for r in stored("whole", T0 + HOUR)] == sorted(map(tuple, then))
