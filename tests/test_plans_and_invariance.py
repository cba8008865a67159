"""Plan shape and invariance: no Python in any plan, no shuffle in the silver step,
pushed-down scans, and results that do not change with partition count or time zone.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from posledger.operators.enrich import silver_rows, trim_text, with_cash_flag, with_kiosk_flag
from posledger.plans import feed_reports as fr
from posledger.plans import lake_jobs as lj
from posledger.plans import settlement_jobs as sj


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PLANNED = {
    "customer_spend": fr.customer_spend,
    "top_customers": fr.top_customers,
    "mode_bank_rollup": fr.mode_bank_rollup,
    "customer_cohorts": fr.customer_cohorts,
    "payment_anomalies": fr.payment_anomalies,
    "store_sales_forecast": fr.store_sales_forecast,
    "redelivery_changes": fr.redelivery_changes,
    "pos_feed_scan": sj.pos_feed_scan,
    "rounding_mode_compare": sj.rounding_mode_compare,
    "daily_store_sales": lj.daily_store_sales,
    "lake_settlement_audit": lj.lake_settlement_audit,
    "bank_reconciliation": lj.bank_reconciliation,
}


@pytest.mark.parametrize("name", sorted(PLANNED))
def test_no_python_evaluation_in_plans(spark, tiny, name):
    plan = executed_plan(PLANNED[name](spark, tiny))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan, f"{name} plans {node}"


def test_silver_step_has_no_shuffle(spark):
    bronze = spark.createDataFrame(
        [("f", None, 0, "2026-01-05", "10:00:00", " STR001", "T01 ", "TXN1", "C1", "UPI", "NA", None, None,
          None, "ED ", "          ")],
        "source_file STRING, run_date DATE, _row_id BIGINT, txn_date STRING, txn_time STRING, store_id STRING, "
        "terminal_id STRING, txn_id STRING, cust_id STRING, payment_mode STRING, partner_bank STRING, "
        "amount_paid DECIMAL(9,2), bank_payable DECIMAL(9,2), customer_payable DECIMAL(9,2), "
        "currency_code STRING, txn_status STRING")
    silver = silver_rows(bronze)
    assert "Exchange" not in executed_plan(silver)
    row = silver.first()
    assert (row["store_id"], row["terminal_id"], row["currency_code"], row["txn_status"]) == \
        ("STR001", "T01", "ED", None)
    assert (row["is_cash"], row["is_self_kiosk"]) == ("N", "N")


def test_feed_scan_prunes_columns_and_pushes_the_day_filter(spark, tiny):
    df = sj.run_date_scan(spark, tiny)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(file_path), StringEndsWith(file_path,POS_TXN_20260301.DAT)" in plan
    # Choosing each file's latest delivery reads three columns, not the records.
    assert "ReadSchema: struct<file_path:string,delivery_id:bigint,arrived_at:timestamp_ntz>" in plan


@pytest.mark.parametrize("mode,expected", [("UPI", "N"), ("CARD", "N"), ("upi", "Y"), ("WALLET", "Y"),
                                           (None, "Y"), ("CASH", "Y")])
def test_cash_flag(spark, mode, expected):
    df = spark.createDataFrame([(mode,)], "payment_mode STRING")
    assert with_cash_flag(df).first()["is_cash"] == expected


@pytest.mark.parametrize("terminal,expected", [("T01", "N"), ("T02", "N"), ("T09", "Y"), (None, "Y"), ("t01", "Y")])
def test_kiosk_flag(spark, terminal, expected):
    df = spark.createDataFrame([(terminal,)], "terminal_id STRING")
    assert with_kiosk_flag(df).first()["is_self_kiosk"] == expected


def test_trim_text_is_idempotent_and_blank_becomes_null(spark):
    df = spark.createDataFrame([("  a b  ", "   ", None)], "x STRING, y STRING, z STRING")
    once = trim_text(df)
    assert once.first().asDict() == {"x": "a b", "y": None, "z": None}
    assert trim_text(once).collect() == once.collect()


def sorted_rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


@pytest.mark.parametrize("query", [fr.customer_spend, fr.hourly_store_sales, lj.daily_store_sales,
                                   fr.store_running_totals])
def test_results_do_not_depend_on_partitions_or_time_zone(spark, tiny, query):
    base = sorted_rows(query(spark, tiny))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = sorted_rows(query(spark, tiny))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.session.timeZone")
    assert base == other


def test_summaries_agree_on_totals(spark, tiny):
    totals = [lj.payment_mode_summary(spark, tiny).agg(F.sum("total_txns"), F.sum("total_amount")).first(),
              lj.cash_summary(spark, tiny).agg(F.sum("total_txns"), F.sum("total_amount")).first(),
              lj.kiosk_summary(spark, tiny).agg(F.sum("total_txns"), F.sum("total_amount")).first(),
              lj.daily_store_sales(spark, tiny).agg(F.sum("total_txns"), F.sum("total_amount_paid")).first()]
    assert len({tuple(t) for t in totals}) == 1


def test_normalize_columns(spark):
    from posledger.operators.enrich import normalize_columns
    df = spark.createDataFrame([(1, "a")], "`TXN-DATE` INT, `Cust-ID` STRING")
    assert normalize_columns(df).columns == ["txn_date", "cust_id"]


def test_inferred_csv_scan_returns_every_silver_row(spark, tiny):
    from pyspark.sql.types import DecimalType, DoubleType
    inferred = lj.csv_scan_inferred(spark, tiny)
    silver = lj.silver_table(spark, tiny)
    assert inferred.count() == silver.count()
    # Inference guesses money as double, which is why the jobs declare their schema.
    assert isinstance(inferred.schema["amount_paid"].dataType, (DoubleType, DecimalType))
    got = inferred.agg(F.sum("amount_paid")).first()[0]
    want = silver.agg(F.sum("amount_paid")).first()[0]
    assert abs(float(got) - float(want)) < 1e-6 * max(1.0, float(want))
    keys = ["source_file", "_row_id"]
    assert inferred.select(*keys).exceptAll(silver.select(*keys)).count() == 0
