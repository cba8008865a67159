"""Settlement rules on small made-up rows: rounding, delivery choice, record checks, routing."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from feed_rows import FEED_SCHEMA, amount_text, delivery, feed_path, feed_record
from posledger.operators.settlement import charge_columns, routed_condition, settle
from posledger.sources.feed import current_lines, feed_rejects, feed_transactions, scan_feed

T0 = dt.datetime(2026, 1, 6, 1, 0, 0)


def feed_df(spark, rows):
    return spark.createDataFrame(rows, FEED_SCHEMA)


# --- rounding ----------------------------------------------------------------

def brute_force_cents(cents: int, rate: float) -> tuple[int, int]:
    """The settlement arithmetic in plain Python floats: round() is half-even on the double."""
    a = cents / 100
    return round(a * rate * 100), round((a + a * rate) * 100)


def charges_of(spark, cents_list, rate, rounding):
    df = spark.createDataFrame([(c,) for c in cents_list], "cents BIGINT").withColumn(
        "amount", (F.col("cents").cast("decimal(18,0)") / 100).cast("decimal(9,2)"))
    charge, payable = charge_columns(F.col("amount"), rate, rounding)
    return {r["cents"]: (r["charge"], r["payable"]) for r in
            df.select("cents", charge.alias("charge"), payable.alias("payable")).collect()}


@pytest.mark.parametrize("rate", [0.025, 0.015])
def test_float_rounding_matches_python_floats_over_a_range(spark, rate):
    cents_list = list(range(5000, 40000))
    got = charges_of(spark, cents_list, rate, "float")
    for cents in cents_list:
        charge, payable = brute_force_cents(cents, rate)
        assert got[cents] == (Decimal(charge).scaleb(-2), Decimal(payable).scaleb(-2)), cents


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=99_999_999), min_size=1, max_size=200))
def test_float_rounding_matches_python_floats_on_random_amounts(spark, cents_list):
    got = charges_of(spark, cents_list, 0.025, "float")
    for cents in cents_list:
        charge, payable = brute_force_cents(cents, 0.025)
        assert got[cents] == (Decimal(charge).scaleb(-2), Decimal(payable).scaleb(-2))


def test_exact_rounding_keeps_amount_plus_charge_equal_to_payable(spark):
    cents_list = list(range(5000, 200001, 7))
    for cents, (charge, payable) in charges_of(spark, cents_list, 0.025, "exact").items():
        assert Decimal(cents).scaleb(-2) + charge == payable


def test_unknown_rounding_mode_is_refused():
    with pytest.raises(ValueError):
        charge_columns(F.col("amount_paid"), 0.025, "banker")


# --- current deliveries and record checks ---------------------------------------

def test_latest_delivery_wins_and_copies_count_once(spark):
    path = feed_path()
    first = delivery(path, 1, T0, [feed_record(txn="TXN000001"), feed_record(txn="TXN000002")])
    later = delivery(path, 2, T0 + dt.timedelta(days=3), [feed_record(txn="TXN000001", amount="000500.00")])
    same_time = delivery(path, 3, T0 + dt.timedelta(days=3), [feed_record(txn="TXN000001", amount="000700.00")])
    copy = [same_time[0]]
    rows = feed_df(spark, first + later + same_time + copy)
    current = current_lines(rows).collect()
    assert [(r["delivery_id"], r["line_no"]) for r in current] == [(3, 1)]
    scanned = scan_feed(rows).collect()
    assert [r["amount_paid"] for r in scanned] == [Decimal("700.00")]


# Deliberately broken, made-up feed records, each with the reason settlement must give.
REJECTS = {
    "": "length",
    feed_record()[:-1]: "length",
    feed_record() + " ": "length",
    feed_record(txn_date="2026-02-30"): "timestamp",
    feed_record(txn_date="2026-02-29"): "timestamp",
    feed_record(txn_time="24:00:00"): "timestamp",
    feed_record(amount="1.000e+03"): "amount",
    feed_record(amount="-00100.00"): "amount",
    feed_record(amount=""): "amount",
    feed_record(amount2="abcdefghi"): "amount",
}


def test_reject_reasons(spark):
    records = list(REJECTS) + [feed_record(txn_time="23:59:59"), feed_record(txn_time="00:00:00")]
    rows = feed_df(spark, delivery(feed_path(), 1, T0, records))
    got = {r["record"]: r["reason"] for r in feed_rejects(rows).collect()}
    assert got == REJECTS
    assert scan_feed(rows).count() == 2


def test_fields_are_stripped_of_tabs_and_no_break_spaces(spark):
    record = feed_record(mode="UPI\t", bank="SBI ", terminal="T02")
    assert len(record) == 120
    row = scan_feed(feed_df(spark, delivery(feed_path(), 1, T0, [record]))).collect()[0]
    assert (row["payment_mode"], row["partner_bank"]) == ("UPI", "SBI")


def test_transactions_take_run_date_and_store_from_the_file(spark):
    record = feed_record(txn_date="2026-01-04", store="STR999", bank="")
    tx = feed_transactions(feed_df(spark, delivery(feed_path("STR001", "20260105"), 1, T0, [record]))).collect()[0]
    assert tx["run_date"] == dt.date(2026, 1, 5)
    assert tx["file_store"] == "STR001" and tx["store_id"] == "STR999"
    assert tx["partner_bank"] is None
    assert tx["txn_timestamp"] == dt.datetime(2026, 1, 4, 10, 0, 0)


def test_cash_and_failed_rows_are_charged_too(spark):
    records = [feed_record(mode="CASH", bank="NA", status="FAILED", amount=amount_text(100000))]
    tx = settle(feed_transactions(feed_df(spark, delivery(feed_path(), 1, T0, records)))).collect()[0]
    assert (tx["bank_charge"], tx["bank_payable"]) == (Decimal("25.00"), Decimal("1025.00"))
    assert (tx["customer_charge"], tx["customer_payable"]) == (Decimal("15.00"), Decimal("1015.00"))


# --- routing --------------------------------------------------------------------

@pytest.mark.parametrize("mode,bank,routed", [
    ("CARD", "HDFC", True), ("UPI", "NA", False), ("CASH", "SBI", False), ("cash", "SBI", True),
    ("CARD", None, True), (None, "ICICI", True), (None, None, True), ("CARD", "na", True),
])
def test_routing_is_case_sensitive_and_lets_blanks_pass(spark, mode, bank, routed):
    df = spark.createDataFrame([(mode, bank)], "payment_mode STRING, partner_bank STRING")
    assert df.select(routed_condition(F.col("payment_mode"), F.col("partner_bank"))).first()[0] is routed


def test_bad_timestamp_raises_in_strict_mode(spark):
    from posledger.operators.enrich import with_txn_timestamp
    df = spark.createDataFrame([("2026-02-30", "10:00:00")], "txn_date STRING, txn_time STRING")
    with pytest.raises(PySparkException):
        with_txn_timestamp(df, strict=True).collect()
    assert with_txn_timestamp(df, strict=False).first()["txn_timestamp"] is None


@pytest.mark.parametrize("amount,rate,float_pair,exact_pair", [
    ("50.60", 0.025, ("1.27", "51.86"), ("1.27", "51.87")),
    ("51.00", 0.015, ("0.76", "51.76"), ("0.77", "51.77")),
])
def test_known_amounts_where_float_and_exact_rounding_differ(spark, amount, rate, float_pair, exact_pair):
    df = spark.createDataFrame([(Decimal(amount),)], "amount DECIMAL(9,2)")
    for mode, want in (("float", float_pair), ("exact", exact_pair)):
        charge, payable = charge_columns(F.col("amount"), rate, mode)
        row = df.select(charge.alias("c"), payable.alias("p")).first()
        assert (str(row["c"]), str(row["p"])) == want, mode


def test_export_of_a_scanned_line_equals_the_original_record(spark, tiny, work_dir):
    from posledger.plans.common import feed_lines
    from posledger.plans.settlement_jobs import pos_feed_export
    from posledger.sources.feed import current_lines

    # Exported lines are written out and read again, as a consumer of the export would.
    pos_feed_export(spark, tiny).write.parquet(f"{work_dir}/exported")
    exported = spark.read.parquet(f"{work_dir}/exported")
    originals = current_lines(feed_lines(spark, tiny)).select("file_path", "line_no", "record")
    clean = originals.where(~F.col("record").rlike("[\\t\\u00a0]"))
    pairs = exported.join(clean, ["file_path", "line_no"])
    assert pairs.count() > 0
    assert pairs.where(F.col("line") != F.col("record")).count() == 0
    rescanned = scan_feed(exported.select(
        "file_path", F.lit(1).cast("bigint").alias("delivery_id"),
        F.lit(T0).cast("timestamp_ntz").alias("arrived_at"), "line_no", F.col("line").alias("record")))
    assert rescanned.exceptAll(scan_feed(feed_lines(spark, tiny))).count() == 0
