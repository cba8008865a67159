"""Queries whose output is approximate or statistical, checked against exact
brute-force versions, sampling bounds and held-out accuracy.
"""

from __future__ import annotations

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from posledger.operators import reports as rp
from posledger.plans import feed_reports as fr
from posledger.plans.common import settled_transactions


@pytest.fixture(scope="module")
def tx_pdf(spark, small):
    cols = ["file_path", "line_no", "store_id", "terminal_id", "cust_id", "payment_mode", "partner_bank",
            "amount_paid", "txn_timestamp"]
    pdf = settled_transactions(spark, small).select(*cols).toPandas()
    pdf["amount"] = pdf["amount_paid"].astype(float)
    return pdf


def test_approximate_distinct_customers_stay_within_the_allowed_error(spark, small):
    exact = fr.daily_distinct_customers(spark, small).select("store_id", "txn_date", "customers")
    approx = fr.approx_daily_customers(spark, small)
    both = exact.join(approx, ["store_id", "txn_date"], "full").toPandas()
    assert both["customers"].notna().all() and both["approx_customers"].notna().all()
    err = (both["approx_customers"] - both["customers"]).abs() / both["customers"].clip(lower=1)
    assert (err <= 0.05).mean() >= 0.95
    assert (err <= 0.10).all()


def test_approximate_quantiles_are_within_one_percent_of_the_exact_rank(spark, small, tx_pdf):
    got = fr.approx_amount_quantiles(spark, small).toPandas()
    groups = tx_pdf.groupby(["store_id", "payment_mode"], dropna=False)["amount_paid"]
    assert len(got) == groups.ngroups
    for _, row in got.iterrows():
        mode = None if pd.isna(row["payment_mode"]) else row["payment_mode"]
        values = sorted(tx_pdf[(tx_pdf["store_id"] == row["store_id"]) &
                               (tx_pdf["payment_mode"].isna() if mode is None else
                                (tx_pdf["payment_mode"] == mode))]["amount_paid"])
        n = len(values)
        assert row["n"] == n
        slack = math.floor(0.01 * n)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            k = math.ceil(q * n)
            allowed = set(values[max(0, k - 1 - slack): min(n, k + slack)])
            assert row[col] in allowed, (row["store_id"], mode, col)


def test_audit_sample_is_reproducible_and_within_stratum_bounds(spark, small, tx_pdf):
    first = fr.audit_sample(spark, small).toPandas()
    second = fr.audit_sample(spark, small).toPandas()
    key = ["file_path", "line_no"]
    assert first.sort_values(key).reset_index(drop=True).equals(second.sort_values(key).reset_index(drop=True))
    assert not first.duplicated(key).any()
    assert len(first.merge(tx_pdf[key], on=key)) == len(first)
    sizes = tx_pdf.groupby(["store_id", "partner_bank"], dropna=False).size()
    drawn = first.groupby(["store_id", "partner_bank"], dropna=False).size()
    for stratum, n in sizes.items():
        k = drawn.get(stratum, 0)
        assert 0.5 * 0.01 * n - 3 <= k <= 1.5 * 0.01 * n + 3, stratum
    other_seed = fr.audit_sample(spark, small, seed=99).toPandas()
    assert set(map(tuple, other_seed[key].values)) != set(map(tuple, first[key].values))


def test_payment_anomalies_match_a_brute_force_robust_z(spark, small, tx_pdf):
    # Feed amounts are spread evenly, so nothing passes the default 3.5; a lower
    # threshold gives both sides rows to compare.
    threshold = 1.2
    got = rp.payment_anomalies(settled_transactions(spark, small), threshold=threshold).toPandas()
    assert len(got) > 0
    pdf = tx_pdf.assign(hour=tx_pdf["txn_timestamp"].dt.hour)
    keys = ["store_id", "terminal_id", "hour"]

    def lower_median(values):
        ordered = sorted(values)
        return ordered[math.ceil(0.5 * len(ordered)) - 1]

    def centre_and_spread(amounts):
        median = lower_median(amounts)
        return median, lower_median((amounts - median).abs())

    flagged = set()
    for (store, *_), group in pdf.groupby(keys, dropna=False):
        median, mad = centre_and_spread(group["amount"])
        if len(group) < 20 or mad <= 0:
            median, mad = centre_and_spread(pdf.loc[pdf["store_id"] == store, "amount"])
        z = 0.6745 * (group["amount"] - median) / mad
        flagged |= set(map(tuple, group.loc[z.abs() > threshold, ["file_path", "line_no"]].values))
    assert set(map(tuple, got[["file_path", "line_no"]].values)) == flagged


def test_forecast_beats_a_flat_mean_on_held_out_days(spark, small):
    tx = settled_transactions(spark, small)
    last = tx.agg(F.max(F.to_date("txn_timestamp"))).first()[0]
    cutoff = last - pd.Timedelta(days=14).to_pytimedelta()
    history = tx.where(F.to_date("txn_timestamp") <= F.lit(cutoff))
    forecast = rp.store_sales_forecast(history).toPandas()
    actual = rp.store_daily_amount(tx.where(F.to_date("txn_timestamp") > F.lit(cutoff))).toPandas()
    assert set(forecast.groupby("store_id").size()) == {14}
    scored = forecast.merge(actual, left_on=["store_id", "forecast_date"], right_on=["store_id", "txn_date"])
    assert len(scored) > 0
    flat = (rp.store_daily_amount(history).groupBy("store_id").agg(F.avg("daily_amount").alias("flat"))
            .toPandas())
    scored = scored.merge(flat, on="store_id")
    actual_amount = scored["daily_amount"].astype(float)
    model_err = (scored["forecast_amount"].astype(float) - actual_amount).abs().mean()
    flat_err = (scored["flat"].astype(float) - actual_amount).abs().mean()
    assert model_err <= flat_err * 1.05
