"""Structured Streaming jobs on made-up deliveries landed in a folder, oldest first."""

from __future__ import annotations

import datetime as dt
import time
from decimal import Decimal

from feed_rows import FEED_SCHEMA, delivery, feed_path, feed_record
from posledger.streaming import feed_stream as fs


def land(spark, landing: str, number: int, rows: list[tuple]) -> None:
    """One delivery group as one Parquet file, written after the ones before it."""
    spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.parquet(f"{landing}/batch={number:04d}")
    time.sleep(1.1)


def at(day: int, hour: int = 1) -> dt.datetime:
    return dt.datetime(2026, 1, day, hour, 0, 0)


def test_hourly_sales_drop_lines_three_days_behind_and_survive_a_restart(spark, work_dir):
    landing, state, checkpoint = f"{work_dir}/landing", f"{work_dir}/state", f"{work_dir}/checkpoint"
    day10 = delivery(feed_path("STR001", "20260110"), 1, at(11),
                     [feed_record(txn_date="2026-01-10", txn_time="10:15:00", amount="000100.00"),
                      feed_record(txn_date="2026-01-10", txn_time="10:45:00", amount="000050.00")])
    day20 = delivery(feed_path("STR001", "20260120"), 2, at(21),
                     [feed_record(txn_date="2026-01-20", txn_time="12:00:00", amount="000010.00")])
    # Arrives after the 2026-01-20 sales: one line far behind them, one within three days.
    late = delivery(feed_path("STR002", "20260121"), 3, at(22),
                    [feed_record(store="STR002", txn_date="2026-01-12", txn_time="09:00:00", amount="000070.00"),
                     feed_record(store="STR002", txn_date="2026-01-18", txn_time="00:30:00", amount="000020.00")])
    # The same file again later: its lines were already counted from the first delivery.
    again = delivery(feed_path("STR001", "20260110"), 4, at(23),
                     [feed_record(txn_date="2026-01-10", txn_time="10:15:00", amount="000999.00")])
    land(spark, landing, 0, day10)
    land(spark, landing, 1, day20)
    fs.start_hourly_sales(spark, landing, state, checkpoint)
    land(spark, landing, 2, late)
    land(spark, landing, 3, again)
    fs.start_hourly_sales(spark, landing, state, checkpoint)
    fs.start_hourly_sales(spark, landing, state, checkpoint)

    got = {(r["store_id"], r["window_start"]): (r["txns"], r["total_amount"])
           for r in fs.hourly_sales(spark, state).collect()}
    assert got == {
        ("STR001", dt.datetime(2026, 1, 10, 10)): (2, Decimal("150.00")),
        ("STR001", dt.datetime(2026, 1, 20, 12)): (1, Decimal("10.00")),
        ("STR002", dt.datetime(2026, 1, 18, 0)): (1, Decimal("20.00")),
    }
    assert fs.dropped_late(spark, state).first()["dropped"] == 1


def test_store_totals_replace_a_redelivered_file(spark, work_dir):
    landing, totals, checkpoint = f"{work_dir}/landing", f"{work_dir}/totals", f"{work_dir}/checkpoint"
    path = feed_path("STR001", "20260110")
    first = delivery(path, 1, at(11), [feed_record(txn="TXN000001", amount="000100.00"),
                                       feed_record(txn="TXN000002", amount="000200.00")])
    second = delivery(path, 2, at(14), [feed_record(txn="TXN000001", amount="000100.00")])
    land(spark, landing, 0, first)
    fs.start_store_totals(spark, landing, totals, checkpoint)
    land(spark, landing, 1, second)
    fs.start_store_totals(spark, landing, totals, checkpoint)
    rows = fs.store_totals(spark, totals).collect()
    assert [(r["store_id"], r["run_date"], r["txns"], r["total_amount"]) for r in rows] == [
        ("STR001", dt.date(2026, 1, 10), 1, Decimal("100.00"))]
    assert rows[0]["total_bank_payable"] == Decimal("102.50")


def test_lateness_marks_use_strictly_earlier_arrivals_across_days(spark):
    from pyspark.sql import functions as F

    arrivals = spark.createDataFrame([
        (dt.datetime(2026, 1, 2, 1), dt.datetime(2026, 1, 1, 20)),
        (dt.datetime(2026, 1, 2, 9), dt.datetime(2026, 1, 1, 10)),
        (dt.datetime(2026, 1, 3, 1), dt.datetime(2026, 1, 2, 23)),
        (dt.datetime(2026, 1, 3, 2), dt.datetime(2026, 1, 2, 5)),
    ], "arrived_at TIMESTAMP_NTZ, max_ts TIMESTAMP_NTZ")
    prior = F.lit(dt.datetime(2025, 12, 31, 12)).cast("timestamp_ntz")
    marks = {r["arrived_at"]: r["m"] for r in fs.arrival_marks(arrivals, prior).collect()}
    assert marks == {
        dt.datetime(2026, 1, 2, 1): dt.datetime(2025, 12, 31, 12),
        dt.datetime(2026, 1, 2, 9): dt.datetime(2026, 1, 1, 20),
        dt.datetime(2026, 1, 3, 1): dt.datetime(2026, 1, 1, 20),
        dt.datetime(2026, 1, 3, 2): dt.datetime(2026, 1, 2, 23),
    }
