"""Reports over settled feed transactions.

Every function takes the transaction rows of
:func:`posledger.plans.common.settled_transactions` -- one row per valid
current feed line, text stripped with blanks as NULL, ``run_date`` from the
file name, ``txn_timestamp`` and both charges -- and returns a DataFrame.

Distinct counts are written as two aggregations (first by the key plus the
counted value, then by the key). Both combine map-side, so a hot key such as the
walk-in customer code or the largest store reaches the reducer as one partial
row per task instead of all its rows.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from posledger.functions.dates import month_start, week_start
from posledger.functions.paths import date_in_name, parent_folder
from posledger.operators.enrich import NON_CASH_MODES, STAFFED_TERMINALS
from posledger.operators.ordinal import with_ordinal
from posledger.operators.settlement import routed_condition, settle
from posledger.session import shared_dir
from posledger.sources.feed import parse_fields

# The walk-in customer code: sales where no customer card was shown.
WALK_IN_CUSTOMER = "CUST10000"
# Payment modes the feed defines, compared exactly.
KNOWN_MODES = ("CASH", "CARD", "UPI")

MONEY_SUM = "decimal(19,2)"


def _sum(col: str) -> Column:
    return F.sum(col).cast(MONEY_SUM)


def _count() -> Column:
    return F.count(F.lit(1))


def _is_kiosk(terminal: Column) -> Column:
    return ~F.coalesce(terminal.isin(list(STAFFED_TERMINALS)), F.lit(False))


def _is_cash(mode: Column) -> Column:
    return ~F.coalesce(mode.isin(list(NON_CASH_MODES)), F.lit(False))


def _identified(cust: Column) -> Column:
    return cust.isNotNull() & (cust != F.lit(WALK_IN_CUSTOMER))


def _txn_day(tx: DataFrame) -> DataFrame:
    return tx.withColumn("txn_day", F.to_date(F.col("txn_timestamp")))


def customer_spend(tx: DataFrame) -> DataFrame:
    """Per customer over the whole period: visits, stores, amounts and first/last seen."""
    per_store = tx.groupBy("cust_id", "store_id").agg(
        _count().alias("txns"),
        F.sum("amount_paid").alias("amount"),
        F.sum("customer_charge").alias("charge"),
        F.sum("customer_payable").alias("payable"),
        F.min("txn_timestamp").alias("first_seen"),
        F.max("txn_timestamp").alias("last_seen"),
    )
    return per_store.groupBy("cust_id").agg(
        F.sum("txns").cast("bigint").alias("txns"),
        F.count("store_id").alias("stores"),
        _sum("amount").alias("total_amount"),
        _sum("charge").alias("total_customer_charge"),
        _sum("payable").alias("total_customer_payable"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def top_customers(tx: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` identified customers with the highest amount paid in each store.

    Ties go to the smaller cust_id. The rank filter lets Spark cut each partition
    to its top rows before the window's shuffle, so a large store does not send
    all of its customers to one task.
    """
    totals = tx.where(_identified(F.col("cust_id"))).groupBy("store_id", "cust_id").agg(
        _sum("amount_paid").alias("total_amount"), _count().alias("txns"))
    order = Window.partitionBy("store_id").orderBy(F.col("total_amount").desc(), F.col("cust_id").asc())
    return (totals.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= n)
            .select("store_id", "rank", "cust_id", "total_amount", "txns"))


def hourly_store_sales(tx: DataFrame) -> DataFrame:
    """Transactions, amount and kiosk transactions per store, date and hour of day."""
    ts = F.col("txn_timestamp")
    return tx.groupBy(
        "store_id", F.to_date(ts).alias("txn_date"), F.hour(ts).alias("hour")
    ).agg(
        _count().alias("txns"),
        _sum("amount_paid").alias("total_amount"),
        F.count_if(_is_kiosk(F.col("terminal_id"))).alias("kiosk_txns"),
    )


def terminal_summary(tx: DataFrame) -> DataFrame:
    """Per store and terminal: transactions, amount and cash transactions."""
    agg = tx.groupBy("store_id", "terminal_id").agg(
        _count().alias("txns"),
        _sum("amount_paid").alias("total_amount"),
        F.count_if(_is_cash(F.col("payment_mode"))).alias("cash_txns"),
    )
    kiosk = F.when(_is_kiosk(F.col("terminal_id")), F.lit("Y")).otherwise(F.lit("N"))
    return agg.select("store_id", "terminal_id", kiosk.alias("is_self_kiosk"),
                      "txns", "total_amount", "cash_txns")


def mode_bank_rollup(tx: DataFrame) -> DataFrame:
    """Amount by store, mode and bank with subtotals per store and mode, per store, and overall.

    ``level`` counts the grouping columns in play (3 down to 0); a NULL in a
    column that is grouped on is a real NULL value.
    """
    agg = tx.rollup("store_id", "payment_mode", "partner_bank").agg(
        _count().alias("txns"),
        _sum("amount_paid").alias("total_amount"),
        F.grouping_id().alias("gid"),
    )
    level = (F.lit(3) - F.bit_count(F.col("gid"))).cast("int")
    return agg.select(level.alias("level"), "store_id", "payment_mode", "partner_bank",
                      "txns", "total_amount")


def store_daily_amount(tx: DataFrame) -> DataFrame:
    """Amount paid per store and calendar date of the transaction timestamp."""
    return tx.groupBy("store_id", F.to_date("txn_timestamp").alias("txn_date")).agg(
        _sum("amount_paid").alias("daily_amount"))


def store_running_totals(tx: DataFrame) -> DataFrame:
    """Daily amount per store with a running total and a seven-day moving sum.

    The windows run over the per-day table (one row per store and day), never
    over transactions.
    """
    daily = store_daily_amount(tx).withColumn("day_no", F.unix_date("txn_date"))
    by_store = Window.partitionBy("store_id").orderBy("day_no")
    running = by_store.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    week = by_store.rangeBetween(-6, 0)
    return daily.select(
        "store_id", "txn_date", "daily_amount",
        F.sum("daily_amount").over(running).cast(MONEY_SUM).alias("running_total"),
        F.sum("daily_amount").over(week).cast(MONEY_SUM).alias("moving_7d"),
    )


def store_day_over_day(tx: DataFrame) -> DataFrame:
    """Each store day's amount against the same weekday one week earlier."""
    # The per-day table (one row per store and day) is read twice; checkpointing it
    # keeps the feed pipeline from running once per side of the join.
    shared_dir(tx.sparkSession)
    daily = store_daily_amount(tx).checkpoint(eager=True)
    prior = daily.select(
        F.col("store_id").alias("p_store"),
        F.date_add("txn_date", 7).alias("p_date"),
        F.col("daily_amount").alias("prior_amount"),
    )
    joined = daily.join(
        prior,
        F.col("store_id").eqNullSafe(F.col("p_store")) & (F.col("txn_date") == F.col("p_date")),
        "left",
    )
    ratio = F.when(F.col("prior_amount") != 0,
                   F.col("daily_amount").cast("double") / F.col("prior_amount").cast("double"))
    return joined.select(
        "store_id", "txn_date", "daily_amount", "prior_amount",
        (F.col("daily_amount") - F.col("prior_amount")).cast(MONEY_SUM).alias("change"),
        ratio.alias("ratio"),
    )


def store_payment_mix(tx: DataFrame) -> DataFrame:
    """Each payment mode's share of a store's amount paid per month."""
    agg = tx.groupBy(
        "store_id", month_start(F.to_date("txn_timestamp")).alias("month"), "payment_mode"
    ).agg(_sum("amount_paid").alias("total_amount"))
    month_total = F.sum("total_amount").over(Window.partitionBy("store_id", "month"))
    share = F.when(month_total != 0, F.col("total_amount").cast("double") / month_total.cast("double"))
    return agg.select("store_id", "month", "payment_mode", "total_amount", share.alias("share"))


def kiosk_weekly_share(tx: DataFrame) -> DataFrame:
    """Weekly share of transactions made at self-service kiosks per store."""
    agg = tx.groupBy("store_id", week_start(F.to_date("txn_timestamp")).alias("week")).agg(
        _count().alias("txns"),
        F.count_if(_is_kiosk(F.col("terminal_id"))).alias("kiosk_txns"),
    )
    return agg.withColumn("kiosk_share", F.col("kiosk_txns").cast("double") / F.col("txns").cast("double"))


def customer_cohorts(tx: DataFrame) -> DataFrame:
    """Weekly retention of identified customers by the week they were first seen."""
    cust_weeks = (tx.where(_identified(F.col("cust_id")))
                  .select("cust_id", week_start(F.to_date("txn_timestamp")).alias("week"))
                  .distinct())
    first = F.min("week").over(Window.partitionBy("cust_id"))
    tagged = cust_weeks.select(
        first.alias("cohort_week"),
        (F.datediff("week", first) / 7).cast("int").alias("weeks_since"),
    )
    active = tagged.groupBy("cohort_week", "weeks_since").agg(_count().alias("active_customers"))
    size = F.max(F.when(F.col("weeks_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_week"))
    return active.select("cohort_week", "weeks_since", "active_customers",
                         F.coalesce(size, F.lit(0)).cast("bigint").alias("cohort_size"))


def duplicate_txns(tx: DataFrame) -> DataFrame:
    """Transaction ids on two or more lines of one store's run date."""
    per_amount = tx.where(F.col("txn_id").isNotNull()).groupBy(
        "store_id", "run_date", "txn_id", "amount_paid").agg(_count().alias("n"))
    per_txn = per_amount.groupBy("store_id", "run_date", "txn_id").agg(
        F.sum("n").cast("bigint").alias("occurrences"),
        F.count("amount_paid").alias("distinct_amounts"),
    )
    return per_txn.where(F.col("occurrences") >= 2)


def late_txns(tx: DataFrame) -> DataFrame:
    """Transactions whose own date is not the run date of the file that carried them."""
    txn_date = F.to_date(F.col("txn_date"), "yyyy-MM-dd")
    late = tx.withColumn("txn_day", txn_date).where(F.col("txn_day") != F.col("run_date"))
    return late.groupBy("store_id", "run_date", F.col("txn_day").alias("txn_date")).agg(
        _count().alias("txns"),
        _sum("amount_paid").alias("total_amount"),
    ).withColumn("days_late", F.datediff("run_date", "txn_date").cast("int"))


def billed_paid_mismatch(tx: DataFrame) -> DataFrame:
    """Lines whose billed and paid amounts differ; settlement charges only the first."""
    return tx.where(F.col("amount_paid") != F.col("amount_paid_2")).select(
        "file_path", "line_no", "txn_id", "amount_paid", "amount_paid_2",
        (F.col("amount_paid_2") - F.col("amount_paid")).cast("decimal(9,2)").alias("difference"),
    )


def mode_bank_conflicts(tx: DataFrame) -> DataFrame:
    """Transactions whose payment mode and partner bank disagree, by the first conflict found."""
    mode, bank = F.col("payment_mode"), F.col("partner_bank")
    conflict = (
        F.when((mode == "CASH") & (bank != "NA"), F.lit("cash_with_bank"))
        .when(mode.isin("CARD", "UPI") & (bank == "NA"), F.lit("noncash_without_bank"))
        .when(bank.isNull(), F.lit("blank_bank"))
        .when(mode.isNull() | ~mode.isin(list(KNOWN_MODES)), F.lit("unknown_mode"))
    )
    return (tx.withColumn("conflict", conflict).where(F.col("conflict").isNotNull())
            .groupBy("store_id", "run_date", "conflict")
            .agg(_count().alias("txns"), _sum("amount_paid").alias("total_amount")))


def daily_distinct_customers(tx: DataFrame) -> DataFrame:
    """Distinct identified customers, walk-in transactions and all transactions per store day."""
    per_cust = tx.groupBy("store_id", F.to_date("txn_timestamp").alias("txn_date"), "cust_id").agg(
        _count().alias("n"))
    cust = F.col("cust_id")
    return per_cust.groupBy("store_id", "txn_date").agg(
        F.count_if(_identified(cust)).alias("customers"),
        F.coalesce(F.sum(F.when(cust == WALK_IN_CUSTOMER, F.col("n"))), F.lit(0)).cast("bigint").alias("walk_in_txns"),
        F.sum("n").cast("bigint").alias("txns"),
    )


def approx_daily_customers(tx: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct identified customers per store day (HyperLogLog++)."""
    cust = F.col("cust_id")
    return tx.groupBy("store_id", F.to_date("txn_timestamp").alias("txn_date")).agg(
        F.approx_count_distinct(F.when(_identified(cust), cust), rsd).cast("bigint").alias("approx_customers"))


def approx_amount_quantiles(tx: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amount paid per store and mode.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across tasks; the rank error is at most n / accuracy.
    """
    q = F.percentile_approx("amount_paid", [0.5, 0.9, 0.99], accuracy)
    agg = tx.groupBy("store_id", "payment_mode").agg(_count().alias("n"), q.alias("q"))
    return agg.select(
        "store_id", "payment_mode", "n",
        F.col("q")[0].cast("decimal(9,2)").alias("p50"),
        F.col("q")[1].cast("decimal(9,2)").alias("p90"),
        F.col("q")[2].cast("decimal(9,2)").alias("p99"),
    )


def audit_sample(tx: DataFrame, fraction: float = 0.01, seed: int = 17, tasks: int | None = None) -> DataFrame:
    """A reproducible sample of transactions for manual audit, ``fraction`` of each stratum.

    The lines of each (store, bank) stratum are numbered in the order of a seeded hash
    and taken at even steps, so a stratum of n lines gives ``fraction * n`` of them,
    rounded, and the same seed gives the same lines. Strata are numbered in blocks
    of hashes by ``tasks`` tasks; none goes to one task.
    """
    drawn = tx.select("file_path", "line_no", "store_id", "partner_bank", "amount_paid",
                      F.xxhash64("file_path", "line_no", F.lit(seed)).alias("draw"))
    numbered = with_ordinal(drawn, ["store_id", "partner_bank"], [F.shiftright("draw", 52)], ["draw", "file_path", "line_no"], tasks=tasks)
    taken = F.floor((F.col("ordinal") + 1) * fraction + 0.5) > F.floor(F.col("ordinal") * fraction + 0.5)
    return numbered.where(taken).drop("draw", "ordinal")


def status_summary(tx: DataFrame) -> DataFrame:
    """Per store, run date and status: transactions, amount and bank charges."""
    return tx.groupBy("store_id", "run_date", "txn_status").agg(
        _count().alias("txns"),
        _sum("amount_paid").alias("total_amount"),
        _sum("bank_charge").alias("total_bank_charge"),
    )


def failed_charge_exposure(tx: DataFrame) -> DataFrame:
    """Charges levied on FAILED transactions per store, bank and month of the run date."""
    failed = tx.where(F.col("txn_status") == "FAILED")
    return failed.groupBy("store_id", "partner_bank", month_start(F.col("run_date")).alias("month")).agg(
        _count().alias("txns"),
        _sum("amount_paid").alias("total_amount"),
        _sum("bank_charge").alias("total_bank_charge"),
        _sum("customer_charge").alias("total_customer_charge"),
        F.count_if(routed_condition(F.col("payment_mode"), F.col("partner_bank"))).alias("routed_txns"),
    )


def monthly_bank_charges(tx: DataFrame) -> DataFrame:
    """Bank charges earned per partner bank and month of the run date, routed rows only."""
    routed = tx.where(routed_condition(F.col("payment_mode"), F.col("partner_bank")))
    return routed.groupBy("partner_bank", month_start(F.col("run_date")).alias("month")).agg(
        _count().alias("txns"),
        _sum("amount_paid").alias("total_amount"),
        _sum("bank_charge").alias("total_bank_charge"),
    )


def bank_file_totals(tx: DataFrame) -> DataFrame:
    """Trailer totals of each bank extract: per bank, store and run date."""
    routed = tx.where(routed_condition(F.col("payment_mode"), F.col("partner_bank")))
    return routed.groupBy("partner_bank", "store_id", "run_date").agg(
        _count().alias("txns"),
        _sum("amount_paid").alias("total_amount"),
        _sum("bank_charge").alias("total_bank_charge"),
        _sum("bank_payable").alias("total_bank_payable"),
    )


def store_days_missing(delivered: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Store days in a period without a delivered file.

    ``delivered`` has (store_id, run_date) of every delivery. Each store's
    calendar is generated from its own row, so no cross join is planned.
    """
    stores = delivered.select("store_id").where(F.col("store_id").isNotNull()).distinct()
    calendar = stores.select(
        "store_id",
        F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("run_date"),
    )
    seen = delivered.select("store_id", "run_date").where(F.col("run_date").isNotNull()).distinct()
    return calendar.join(seen, ["store_id", "run_date"], "left_anti")


def store_sales_forecast(tx: DataFrame, horizon: int = 14, half_life: int = 6) -> DataFrame:
    """Forecast each store's daily amount paid for the ``horizon`` days after its last sales day.

    The forecast for a day is the store's mean daily amount on the same weekday
    over its whole history, in which a day's weight halves every ``half_life`` weeks
    (falling back to the mean over all days when a weekday has no sales). Everything runs on the
    per-store-day table; each store's future days are generated from its own
    row.
    """
    # The per-day table feeds every branch below; checkpointing it (one row per store
    # and day) runs the feed pipeline once instead of once per branch.
    shared_dir(tx.sparkSession)
    daily = store_daily_amount(tx).where(F.col("txn_date").isNotNull()).checkpoint(eager=True)
    last = daily.groupBy("store_id").agg(F.max("txn_date").alias("last_day"))
    span = daily.join(last, "store_id").withColumn(
        "weight", F.pow(F.lit(0.5), F.datediff("last_day", "txn_date") / (7.0 * half_life)))
    mean = F.sum(F.col("daily_amount").cast("double") * F.col("weight")) / F.sum("weight")
    by_weekday = span.groupBy("store_id", F.dayofweek("txn_date").alias("weekday")).agg(
        mean.alias("weekday_mean"), F.count(F.lit(1)).alias("weekday_days"))
    overall = span.groupBy("store_id").agg(mean.alias("store_mean"),
                                           F.count(F.lit(1)).alias("history_days"))
    future = last.select("store_id", F.explode(F.sequence(F.date_add("last_day", 1),
                                                          F.date_add("last_day", horizon))).alias("forecast_date"))
    future = future.withColumn("weekday", F.dayofweek("forecast_date"))
    out = (future.join(by_weekday, ["store_id", "weekday"], "left").join(overall, "store_id", "left"))
    return out.select(
        "store_id", "forecast_date",
        F.coalesce("weekday_mean", "store_mean").cast("decimal(19,2)").alias("forecast_amount"),
        F.when(F.col("weekday_mean").isNotNull(), F.lit("weekday_mean")).otherwise(F.lit("store_mean"))
         .alias("method"),
        F.coalesce("weekday_days", F.col("history_days")).cast("bigint").alias("basis_days"),
    )


def payment_anomalies(tx: DataFrame, threshold: float = 3.5, min_txns: int = 20, accuracy: int = 10000) -> DataFrame:
    """Transactions whose amount is unusual for their store, terminal and hour of day.

    Flags robust z-scores, (amount - median) / spread, beyond ``threshold``. The spread is the
    median absolute deviation / 0.6745. A group (store, terminal, hour) with fewer than
    ``min_txns`` transactions, or of which over half have one amount, says too little; its
    transactions are scored against all of their store's. If those have no median deviation
    either, their mean absolute deviation * 1.2533 is the spread. Blank terminals and stores are
    groups like any other. Medians come from ``percentile_approx``, which merges bounded
    sketches across tasks, so a large group costs no more than a small one.
    """
    keys = ["store_id", "terminal_id", "hour"]
    # The rows feed several aggregations and joins; checkpointing the few columns
    # they need (to the session's shared folder) computes the feed pipeline -- scan,
    # de-duplication, parsing -- once instead of once per branch.
    shared_dir(tx.sparkSession)
    scored = tx.select("file_path", "line_no", "store_id", "terminal_id", F.hour("txn_timestamp").alias("hour"),
                       "amount_paid", F.col("amount_paid").cast("double").alias("amount")).checkpoint(eager=True)

    def joined(rows: DataFrame, groups: DataFrame, by: list[str]) -> DataFrame:
        """``rows`` with the values of their group, NULL keys included."""
        other = groups.withColumnsRenamed({k: f"of_{k}" for k in by})
        return rows.join(other, reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"of_{k}")) for k in by])).drop(*[f"of_{k}" for k in by])

    for level, by in (("group", keys), ("store", keys[:1])):
        centre = scored.groupBy(*by).agg(_count().alias(f"{level}_txns"),
                                         F.percentile_approx("amount", 0.5, accuracy).alias(f"{level}_median"))
        scored = joined(scored, centre, by)
        away = F.abs(F.col("amount") - F.col(f"{level}_median"))
        spread = scored.groupBy(*by).agg(F.percentile_approx(away, 0.5, accuracy).alias(f"{level}_mad"), F.avg(away).alias(f"{level}_mean"))
        scored = joined(scored, spread, by)
    enough = (F.col("group_txns") >= min_txns) & (F.col("group_mad") > 0)
    chosen = {c: F.when(enough, F.col(f"group_{c}")).otherwise(F.col(f"store_{c}")) for c in ("txns", "median", "mad", "mean")}
    spread = F.when(chosen["mad"] > 0, chosen["mad"] / 0.6745).when(chosen["mean"] > 0, chosen["mean"] * 1.2533)
    return scored.select("file_path", "line_no", *keys, "amount_paid", *[chosen[c].alias(f"group_{c}") for c in ("txns", "median", "mad")],
                         ((F.col("amount") - chosen["median"]) / spread).alias("robust_z")).where(F.abs("robust_z") > threshold)


def settlement_controls(checked: DataFrame) -> DataFrame:
    """Control counts of a settlement run per run date and store (both from the file name).

    ``checked`` holds the current feed lines with their reject ``reason``. One
    pass over them gives: lines read, lines settled, lines rejected per reason,
    settled lines routed to a bank, and the amount and both charges settled.
    Every measure is a map-side combinable count or sum.
    """
    reason = F.col("reason")
    valid = reason.isNull()
    rows = settle(parse_fields(checked, blanks_as_null=True)).select(
        date_in_name(F.col("file_path"), "POS_TXN_", ".DAT").alias("run_date"),
        parent_folder(F.col("file_path")).alias("store_id"),
        "reason",
        (valid & routed_condition(F.col("payment_mode"), F.col("partner_bank"))).alias("routed"),
        *[F.when(valid, F.col(c)).alias(c) for c in ("amount_paid", "bank_charge", "customer_charge")],
    )
    return rows.groupBy("run_date", "store_id").agg(
        _count().alias("lines"),
        F.count_if(valid).alias("settled_lines"),
        F.count_if(reason == "length").alias("rejected_length"),
        F.count_if(reason == "timestamp").alias("rejected_timestamp"),
        F.count_if(reason == "amount").alias("rejected_amount"),
        F.count_if(F.col("routed")).alias("routed_lines"),
        F.coalesce(_sum("amount_paid"), F.lit(0).cast(MONEY_SUM)).alias("total_amount"),
        F.coalesce(_sum("bank_charge"), F.lit(0).cast(MONEY_SUM)).alias("total_bank_charge"),
        F.coalesce(_sum("customer_charge"), F.lit(0).cast(MONEY_SUM)).alias("total_customer_charge"),
    )


def terminal_failure_rate(tx: DataFrame) -> DataFrame:
    """Per store, terminal and transaction date: transactions, FAILED transactions,
    their share, and the amount and charges still levied on the failed ones.
    """
    failed = F.col("txn_status") == F.lit("FAILED")
    agg = tx.groupBy("store_id", "terminal_id", F.to_date("txn_timestamp").alias("txn_date")).agg(
        _count().alias("txns"),
        F.count_if(failed).alias("failed_txns"),
        F.coalesce(F.sum(F.when(failed, F.col("amount_paid"))), F.lit(0)).cast(MONEY_SUM).alias("failed_amount"),
        F.coalesce(F.sum(F.when(failed, F.col("bank_charge") + F.col("customer_charge"))), F.lit(0))
         .cast(MONEY_SUM).alias("failed_charges"),
    )
    return agg.select("store_id", "terminal_id", "txn_date", "txns", "failed_txns",
                      (F.col("failed_txns").cast("double") / F.col("txns").cast("double")).alias("failed_share"),
                      "failed_amount", "failed_charges")


def quarantine_trend(rejects: DataFrame) -> DataFrame:
    """Rejected feed lines per store, week of the run date (Monday) and reason,
    with the number of files they came from.

    Two-level aggregation: first per file, then per week, so a store with many
    bad lines sends one partial row per file and task.
    """
    per_file = rejects.groupBy("store_id", week_start(F.col("run_date")).alias("week"), "reason", "file_path").agg(
        _count().alias("n"))
    return per_file.groupBy("store_id", "week", "reason").agg(
        F.sum("n").cast("bigint").alias("lines"), _count().alias("files"))


def bank_payout_schedule(tx: DataFrame) -> DataFrame:
    """Per partner bank and run date: routed transactions, bank payable and bank
    charges, with the bank's payable accumulated over run dates.

    The running total is a window over the per-day table (one row per bank and
    run date), never over transactions. A blank bank is its own (NULL) group.
    """
    routed = tx.where(routed_condition(F.col("payment_mode"), F.col("partner_bank")))
    daily = routed.groupBy("partner_bank", "run_date").agg(
        _count().alias("txns"),
        _sum("bank_payable").alias("total_bank_payable"),
        _sum("bank_charge").alias("total_bank_charge"),
    )
    to_date = Window.partitionBy("partner_bank").orderBy("run_date").rowsBetween(Window.unboundedPreceding,
                                                                                 Window.currentRow)
    return daily.select("partner_bank", "run_date", "txns", "total_bank_payable", "total_bank_charge",
                        F.sum("total_bank_payable").over(to_date).cast(MONEY_SUM).alias("cumulative_bank_payable"))


def customer_store_switching(tx: DataFrame) -> DataFrame:
    """Per identified customer and month of the transaction date: stores visited,
    amount, the primary store (most amount paid, ties to the smaller store id),
    its share of the month's amount, and the previous month's primary store when
    the customer switched (NULL otherwise, and without a visit in that month).

    Aggregated per (customer, month, store) first, so the walk-in code, which
    is excluded anyway, and busy customers reach the per-customer window as a
    handful of monthly rows.
    """
    month = month_start(F.to_date("txn_timestamp"))
    per_store = (tx.where(_identified(F.col("cust_id")))
                 .groupBy("cust_id", month.alias("month"), "store_id")
                 .agg(_sum("amount_paid").alias("amount")))
    by_amount = Window.partitionBy("cust_id", "month").orderBy(F.col("amount").desc(),
                                                               F.col("store_id").asc_nulls_first())
    first = F.col("rn") == 1
    monthly = per_store.withColumn("rn", F.row_number().over(by_amount)).groupBy("cust_id", "month").agg(
        _count().alias("stores"),
        _sum("amount").alias("total_amount"),
        F.max(F.when(first, F.col("store_id"))).alias("primary_store"),
        F.max(F.when(first, F.col("amount"))).alias("primary_amount"),
    )
    by_month = Window.partitionBy("cust_id").orderBy("month")
    previous = F.when(F.lag("month").over(by_month) == F.add_months("month", -1), F.lag("primary_store").over(by_month))
    share = F.when(F.col("total_amount") != 0,
                   F.col("primary_amount").cast("double") / F.col("total_amount").cast("double"))
    return monthly.select(
        "cust_id", "month", "stores", "total_amount", "primary_store", share.alias("primary_share"),
        F.when(~previous.eqNullSafe(F.col("primary_store")), previous).alias("switched_from"))


def currency_exposure(tx: DataFrame) -> DataFrame:
    """Per store, run date and currency code: settled transactions whose currency
    is not exactly 'INR' (lower case, other currencies, blank as NULL), with the
    amount and both charges settled as if they were rupees.
    """
    foreign = tx.where(~F.col("currency_code").eqNullSafe(F.lit("INR")))
    return foreign.groupBy("store_id", "run_date", "currency_code").agg(
        _count().alias("txns"),
        _sum("amount_paid").alias("total_amount"),
        _sum("bank_charge").alias("total_bank_charge"),
        _sum("customer_charge").alias("total_customer_charge"),
    )


def terminal_kiosk_mix(tx: DataFrame) -> DataFrame:
    """Per store, week (Monday of the transaction date) and terminal: transactions,
    amount, the terminal's share of the store-week's transactions and amount, and
    whether it is a self-service kiosk. The shares are windows over the
    per-terminal table (a handful of rows per store and week).
    """
    week = week_start(F.to_date("txn_timestamp"))
    per_terminal = tx.groupBy("store_id", week.alias("week"), "terminal_id").agg(
        _count().alias("txns"), _sum("amount_paid").alias("total_amount"))
    store_week = Window.partitionBy("store_id", "week")
    week_txns = F.sum("txns").over(store_week)
    week_amount = F.sum("total_amount").over(store_week)
    kiosk = F.when(_is_kiosk(F.col("terminal_id")), F.lit("Y")).otherwise(F.lit("N"))
    return per_terminal.select(
        "store_id", "week", "terminal_id", kiosk.alias("is_self_kiosk"), "txns", "total_amount",
        (F.col("txns").cast("double") / week_txns.cast("double")).alias("txn_share"),
        F.when(week_amount != 0, F.col("total_amount").cast("double") / week_amount.cast("double"))
         .alias("amount_share"))
