"""Fixed-width writing and reading on small made-up rows: widths, refusals, order, reruns."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from hypothesis import strategies as st

from feed_rows import FEED_SCHEMA, delivery, feed_path, feed_record
from posledger.plans.settlement_jobs import read_settlement, run_settlement
from posledger.sources import copybook as cb
from posledger.sources.fixed_width import read_fixed_width

T0 = dt.datetime(2026, 1, 6, 1, 0, 0)

SETTLED_SCHEMA = ("txn_date STRING, txn_time STRING, store_id STRING, terminal_id STRING, txn_id STRING, "
                  "cust_id STRING, payment_mode STRING, partner_bank STRING, amount_paid DECIMAL(9,2), "
                  "amount_paid_2 DECIMAL(9,2), bank_charge DECIMAL(9,2), bank_payable DECIMAL(9,2), "
                  "customer_charge DECIMAL(9,2), customer_payable DECIMAL(9,2), currency_code STRING, "
                  "txn_status STRING")


def settled_row(**over):
    row = dict(txn_date="2026-01-05", txn_time="10:00:00", store_id="STR001", terminal_id="T01",
               txn_id="TXN000001", cust_id="CUST10001", payment_mode="CARD", partner_bank="HDFC",
               amount_paid=Decimal("1000.00"), amount_paid_2=Decimal("1000.00"), bank_charge=Decimal("25.00"),
               bank_payable=Decimal("1025.00"), customer_charge=Decimal("15.00"),
               customer_payable=Decimal("1015.00"), currency_code="INR", txn_status="SUCCESS")
    row.update(over)
    return tuple(row.values())


# --- layouts ----------------------------------------------------------------

LAYOUT = """      * made-up layout for the tests
       01  TEST-REC.
           05  TXN-ID               PIC X(12).
           05  FILLER               PIC X(1).
           05  AMOUNT-PAID          PIC 9(7)V99.
"""


def test_layout_offsets_widths_and_names(spark):
    fields = cb.layout_from_text(spark, LAYOUT)
    assert [(f.column, f.offset, f.width, f.kind) for f in fields] == [
        ("txn_id", 0, 12, "text"), ("filler", 12, 1, "text"), ("amount_paid", 13, 9, "implied")]


def test_unsupported_picture_clause_is_refused(spark):
    with pytest.raises(ValueError, match="AMOUNT"):
        cb.layout_from_text(spark, LAYOUT.replace("9(7)V99", "S9(7)V99 COMP-3"))


def test_layout_scan_keeps_padding_scales_money_and_drops_fillers(spark):
    layout = cb.layout_from_text(spark, LAYOUT)
    lines = spark.createDataFrame([("f", 1, "TXN1         000198885"), ("f", 2, "TXN2         00019888X"),
                                   ("f", 3, "short")], "file_path STRING, line_no BIGINT, record STRING")
    rows = read_fixed_width(lines, layout).collect()
    assert [(r["txn_id"], r["amount_paid"]) for r in rows] == [("TXN1        ", Decimal("1988.85"))]
    assert "filler" not in rows[0].asDict()


def test_a_layout_no_record_fits_is_refused(spark):
    layout = cb.layout_from_text(spark, LAYOUT.replace("X(12)", "X(13)"))
    lines = spark.createDataFrame([("f", 1, "TXN1         000198885")], "file_path STRING, line_no BIGINT, record STRING")
    with pytest.raises(ValueError, match="fits the layout"):
        read_fixed_width(lines, layout)


# --- ordinals ----------------------------------------------------------------


# --- settlement job reruns -------------------------------------------------------

def test_rerunning_a_day_removes_banks_no_longer_present(spark, work_dir):
    path = feed_path("STR001", "20260105")
    first = delivery(path, 1, T0, [feed_record(txn="TXN000001", bank="HDFC"),
                                   feed_record(txn="TXN000002", bank="SBI"),
                                   feed_record(txn="TXN000003", bank="ICICI", amount="1e3")])
    lines = spark.createDataFrame(first, FEED_SCHEMA)
    out = run_settlement(spark, lines, work_dir, "2026-01-05")
    banks = sorted(os.listdir(f"{out.bank}/run_date=2026-01-05/store_id=STR001"))
    assert banks == ["partner_bank=HDFC", "partner_bank=SBI"]
    quarantined = spark.read.parquet(out.quarantine).collect()
    assert [(r["line_no"], r["reason"]) for r in quarantined] == [(3, "amount")]

    again = delivery(path, 2, T0 + dt.timedelta(days=1), [feed_record(txn="TXN000001", bank="HDFC")])
    run_settlement(spark, spark.createDataFrame(first + again, FEED_SCHEMA), work_dir, "2026-01-05")
    banks = sorted(os.listdir(f"{out.bank}/run_date=2026-01-05/store_id=STR001"))
    assert banks == ["partner_bank=HDFC"]
    kinds = sorted((r["kind"], r["source_line"]) for r in read_settlement(spark, out).collect())
    assert kinds == [("bank", 1), ("customer", 1), ("lake", 1)]



def test_a_day_written_by_several_tasks_reads_back_in_order(spark, work_dir):
    from posledger.plans.lake_jobs import (BRONZE_CSV_HEADER, BRONZE_SCHEMA, read_bronze_csv, read_csv_records,
                                           write_bronze_csv)
    from posledger.sinks.layers import csv_header_line

    day = dt.date(2026, 1, 5)
    rows = [(f"datalake/STR001/RAW_POS_DATALAKE_20260105.TXT", day, i, "2026-01-05", "10:00:00", "STR001",
             "T01 ", f"TXN{i:06d}", "CUST10001 ", "CARD      ", "HDFC           ", Decimal("10.00"),
             Decimal("10.25"), Decimal("10.15"), "INR", "SUCCESS   ") for i in range(3000)]
    bronze = spark.createDataFrame(rows, BRONZE_SCHEMA)
    path = f"{work_dir}/bronze_csv"
    # Small input would be coalesced into one task; keep the eight range partitions.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_bronze_csv(bronze, path)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    parts = [f for f in os.listdir(f"{path}/run_date=2026-01-05") if f.endswith(".csv")]
    assert len(parts) > 1
    records = read_csv_records(spark, path, csv_header_line(BRONZE_CSV_HEADER)).orderBy("record_no").collect()
    assert [r["record_no"] for r in records] == list(range(1, 3001))
    assert [int(r["csv_record"].split(",")[0]) for r in records] == list(range(3000))
    assert records[0]["csv_record"].split(",")[4] == "T01 "
    assert read_bronze_csv(spark, path).count() == 3000


def test_the_stale_feed_layout_is_refused_on_the_feed(spark, tiny, odd):
    from posledger.plans.lake_jobs import layout_scan
    for tables in (tiny, odd):
        with pytest.raises(ValueError, match="fits the layout"):
            layout_scan(spark, tables, "pos_txn_old", "pos_feed_lines")


def test_a_layout_is_refused_even_when_some_line_has_its_width(spark):
    layout = cb.layout_from_text(spark, LAYOUT)
    # Right width, but a point where the layout wants digits only.
    lines = spark.createDataFrame([("f", 1, "TXN1         0001988.5")], "file_path STRING, line_no BIGINT, record STRING")
    with pytest.raises(ValueError):
        read_fixed_width(lines, layout)


TEXT = st.text(alphabet="ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789-", max_size=4)


def test_rerunning_one_bronze_csv_day_leaves_other_days_byte_identical(spark, work_dir):
    from posledger.plans.lake_jobs import BRONZE_SCHEMA, write_bronze_csv

    def rows(day, amount):
        return [(f"datalake/STR001/RAW_POS_DATALAKE_{day:%Y%m%d}.TXT", day, i, f"{day}", "10:00:00", "STR001",
                 "T01 ", f"TXN{i:06d}", "CUST10001 ", "CARD      ", "HDFC           ", Decimal(amount),
                 Decimal("10.25"), Decimal("10.15"), "INR", "SUCCESS   ") for i in range(3)]

    d1, d2 = dt.date(2026, 1, 5), dt.date(2026, 1, 6)
    path = f"{work_dir}/bronze_csv"
    write_bronze_csv(spark.createDataFrame(rows(d1, "10.00") + rows(d2, "10.00"), BRONZE_SCHEMA), path)

    def contents(day):
        folder = f"{path}/run_date={day}"
        return {f: open(f"{folder}/{f}", "rb").read() for f in sorted(os.listdir(folder)) if f.endswith(".csv")}

    before_d2, before_d1 = contents(d2), contents(d1)
    write_bronze_csv(spark.createDataFrame(rows(d1, "20.00"), BRONZE_SCHEMA), path)
    assert contents(d2) == before_d2
    after_d1 = b"".join(contents(d1).values())
    assert b"20.00" in after_d1 and after_d1 != b"".join(before_d1.values())
    assert after_d1.startswith(b'"",txn_date,')
