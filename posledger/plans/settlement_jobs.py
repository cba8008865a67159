"""Settlement of the POS feed and the operators it is built from.

:func:`run_settlement` is the production job: it settles the valid current
feed lines of one run date (or all of them), writes the lake, customer and bank
extracts plus the quarantine of rejected lines, and returns where it wrote.
The query functions around it take ``(spark, tables_dir)``, run it into a fresh
folder when they need its output, and return what was written, read back.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posledger.functions.money import (
    cents_to_decimal,
    exact_charge_cents,
    exact_payable_cents,
    float_charge_cents,
    float_payable_cents,
)
from posledger.functions.paths import date_in_name, parent_folder
from posledger.functions.text import cut, strip_ws
from posledger.operators import reports as rp
from posledger.operators.audits import missing_numbers, paid_again, purchases_per_day
from posledger.operators.enrich import bank_present as bank_present_op
from posledger.operators.enrich import with_cash_flag, with_kiosk_flag, with_txn_timestamp
from posledger.operators.settlement import (
    BANK_RATE,
    CUSTOMER_RATE,
    routed_condition,
    settle,
    with_bank_charges,
    with_customer_charges,
)
from posledger.plans.common import both_feeds, feed_lines
from posledger.session import new_work_dir
from posledger.sinks.extracts import (
    LAKE_TAIL,
    LAKE_TEXT,
    bank_line,
    customer_line,
    feed_line,
    lake_line,
    read_extract,
    with_positions,
    write_extract,
)
from posledger.sinks.layers import write_days
from posledger.sources.feed import (
    FEED_FIELDS,
    FEED_WIDTH,
    current_lines,
    feed_rejects,
    feed_transactions,
    parse_fields,
    rejects_of,
    repaired_lines,
    scan_feed,
    transactions_of,
    with_reject_reason,
    with_repairs,
)

KINDS = ("lake", "customer", "bank")


def _day(d: date | str | None) -> date | None:
    if d is None or isinstance(d, date):
        return d
    return date.fromisoformat(d)


def lines_of_day(lines: DataFrame, run_date: date | str | None) -> DataFrame:
    """Feed lines of the files named for ``run_date`` (all files when None).

    The date is taken from the file name only, so the late lines of the day
    before carried in that file belong to it. The filter is on file_path and
    reaches the Parquet scan.
    """
    d = _day(run_date)
    if d is None:
        return lines
    return lines.where(F.col("file_path").endswith(f"POS_TXN_{d:%Y%m%d}.DAT"))


def settlement_lines(lines: DataFrame, rounding: str = "float", checked: DataFrame | None = None,
                     kinds: Sequence[str] = KINDS) -> DataFrame:
    """The extract lines of the valid current feed lines, of all ``kinds`` unless some are named.

    Columns: kind ('lake', 'customer', 'bank'), run_date, store_id (the
    file's store), source_line (the feed line number), partner_bank (bank lines
    only; a blank bank is ''), line. ``checked`` may supply the current lines
    with their reject reason already computed.
    """
    tx = settle(transactions_of(checked) if checked is not None else feed_transactions(lines), rounding=rounding)
    routed = routed_condition(F.col("payment_mode"), F.col("partner_bank"))
    base = [F.col("run_date"), F.col("file_store").alias("store_id"), F.col("line_no").alias("source_line")]
    nobody = F.lit(None).cast("string").alias("partner_bank")
    made = {
        "lake": F.struct(F.lit("lake").alias("kind"), nobody, lake_line().alias("line")),
        "customer": F.struct(F.lit("customer").alias("kind"), nobody, customer_line().alias("line")),
        "bank": F.when(routed, F.struct(F.lit("bank").alias("kind"), F.coalesce(F.col("partner_bank"), F.lit("")).alias("partner_bank"),
                                        bank_line().alias("line"))),
    }
    per_kind = F.array(*[made[kind] for kind in kinds])
    out = tx.select(*base, F.explode(F.array_compact(per_kind)).alias("x"))
    return out.select("x.kind", "run_date", "store_id", "source_line", "x.partner_bank", "x.line")


@dataclass
class SettlementOutput:
    root: str
    lake: str
    customer: str
    bank: str
    quarantine: str
    manifest: str
    lines: int


FOLDER_KEYS = ["kind", "run_date", "store_id", "partner_bank"]
MANIFEST_SCHEMA = "source_line BIGINT, store_id STRING, partner_bank STRING, kind STRING, run_date DATE"


def run_settlement(spark: SparkSession, lines: DataFrame, dst: str, run_date: date | str | None = None,
                   rounding: str = "float", repair: bool = False, kinds: Sequence[str] = KINDS) -> SettlementOutput:
    """Settle the feed and write its extracts below ``dst``.

    ``dst/lake``, ``dst/customer`` and ``dst/bank`` hold one folder per run
    date and store (and bank for ``bank``), lines in feed order;
    ``dst/quarantine`` holds rejected lines with their reason, per run date;
    ``dst/manifest`` records which feed lines each folder holds.

    The current lines are checked once and kept (persisted) for both the
    settled rows and the quarantine. All extract lines are built and checked in
    one pass before anything is overwritten, so a value that does not fit its
    field fails the run with the field's name and leaves earlier outputs as they
    were. With a ``run_date`` only that day's folders are replaced, removing
    extracts of stores or banks no longer present; without one, every day is
    replaced.

    ``kinds`` names the extracts to write, all three by default. With ``repair``, rejected lines that still hold a whole transaction are settled too and leave
    the quarantine; ``dst/recovered`` lists them. As days are replaced whole, doing it again
    settles no line twice.
    """
    day = _day(run_date)
    feed = lines_of_day(lines, day)
    checked = with_reject_reason(current_lines(feed)).persist(StorageLevel.MEMORY_AND_DISK)
    recovered = repaired_lines(checked) if repair else None
    settled = with_repairs(checked, recovered) if repair else checked
    extract = settlement_lines(feed, rounding, settled, kinds).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Forces every line expression, so width and sign checks fire here.
        n = extract.agg(F.count(F.lit(1)).alias("n"), F.sum(F.length("line")).alias("chars")).collect()[0]["n"]
        suffix = f"/run_date={day:%Y-%m-%d}" if day else ""
        parts = ["store_id"] if day else ["run_date", "store_id"]
        out = SettlementOutput(dst, f"{dst}/lake", f"{dst}/customer", f"{dst}/bank", f"{dst}/quarantine",
                               f"{dst}/manifest", int(n))
        for kind in kinds:
            rows = extract.where(F.col("kind") == kind)
            keys = parts + (["partner_bank"] if kind == "bank" else [])
            write_extract(rows, f"{dst}/{kind}{suffix}", keys, order_by=["source_line"])
        manifest = extract.select("source_line", "store_id", "partner_bank", "kind", "run_date")
        tables = {"manifest": manifest, "quarantine": rejects_of(settled)}
        if repair:
            tables["recovered"] = recovered.withColumn("run_date", date_in_name(F.col("file_path"), "POS_TXN_", ".DAT")).drop("reason")
        for name, rows in tables.items():
            if day:
                rows.drop("run_date").write.mode("overwrite").parquet(f"{dst}/{name}{suffix}")
            else:
                write_days(rows, f"{dst}/{name}", replace_all=True)
    finally:
        extract.unpersist()
        checked.unpersist()
    return out


EXTRACT_KEYS = {
    "lake": "run_date DATE, store_id STRING",
    "customer": "run_date DATE, store_id STRING",
    "bank": "run_date DATE, store_id STRING, partner_bank STRING",
}


def read_settlement(spark: SparkSession, out: SettlementOutput, kinds: Sequence[str] = KINDS) -> DataFrame:
    """The written extracts of ``kinds`` read back in the settlement row form.

    Each line's position in its folder, counted from the files themselves, is
    looked up in the manifest to give back its ``source_line``; a line written
    out of order would come back with the wrong one.
    """
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(out.manifest)
    parts = []
    for kind in kinds:
        keys = [k.split(" ")[0] for k in EXTRACT_KEYS[kind].split(", ")]
        written = read_extract(spark, getattr(out, kind), EXTRACT_KEYS[kind])
        if kind == "bank":
            written = written.withColumn("partner_bank", F.coalesce(F.col("partner_bank"), F.lit("")))
        index = with_positions(manifest.where(F.col("kind") == kind), keys, order="source_line")
        cond = F.col("w.position") == F.col("m.position")
        for k in keys:
            cond = cond & F.col(f"w.{k}").eqNullSafe(F.col(f"m.{k}"))
        matched = written.alias("w").join(index.alias("m"), cond).select(
            F.lit(kind).alias("kind"), F.col("w.run_date").alias("run_date"), F.col("w.store_id").alias("store_id"),
            F.col("m.source_line").alias("source_line"),
            (F.col("w.partner_bank") if kind == "bank" else F.lit(None).cast("string")).alias("partner_bank"),
            F.col("w.line").alias("line"))
        parts.append(matched)
    return reduce(DataFrame.unionByName, parts)


def settlement(spark: SparkSession, tables_dir: str, dst: str | None = None) -> DataFrame:
    """Settle every valid current feed line and write all extracts; return the
    written lines (kind, run_date, store_id, source_line, partner_bank, line).
    """
    out = run_settlement(spark, feed_lines(spark, tables_dir), dst or new_work_dir(spark, "settlement"))
    return read_settlement(spark, out)


def _extract_query(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    out = run_settlement(spark, feed_lines(spark, tables_dir), new_work_dir(spark, f"{kind}-extract"), kinds=[kind])
    settled = read_settlement(spark, out, [kind])
    cols = ["run_date", "store_id", "source_line", "line"]
    return settled.select("partner_bank", *cols) if kind == "bank" else settled.select(*cols)


def lake_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lake extract lines of every settled transaction, read back."""
    return _extract_query(spark, tables_dir, "lake")


def customer_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer charge lines of every settled transaction, read back."""
    return _extract_query(spark, tables_dir, "customer")


def bank_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bank settlement lines of every routed transaction, read back."""
    return _extract_query(spark, tables_dir, "bank")


def feed_quarantine(spark: SparkSession, tables_dir: str, dst: str | None = None) -> DataFrame:
    """Current feed lines settlement rejects, written per run date and read back."""
    path = f"{dst or new_work_dir(spark, 'quarantine')}/quarantine"
    write_days(feed_rejects(feed_lines(spark, tables_dir)), path)
    return (spark.read.schema("file_path STRING, line_no BIGINT, store_id STRING, reason STRING, record STRING, "
                              "run_date DATE").parquet(path)
            .select("file_path", "line_no", "run_date", "store_id", "reason", "record"))


RECOVERED_SCHEMA = ("file_path STRING, delivery_id BIGINT, line_no BIGINT, delivered STRING, repair STRING, record STRING, "
                    "run_date DATE")


def quarantine_recovery(spark: SparkSession, tables_dir: str, dst: str | None = None) -> DataFrame:
    """Settle the feed together with rejected lines that could be repaired; return those lines as settled."""
    dst = dst or new_work_dir(spark, "recovery")
    run_settlement(spark, feed_lines(spark, tables_dir), dst, repair=True)
    recovered = spark.read.schema(RECOVERED_SCHEMA).parquet(f"{dst}/recovered").withColumn("reason", F.lit(None).cast("string"))
    return settle(transactions_of(recovered)).select(
        "file_path", "line_no", "repair", "run_date", F.col("file_store").alias("store_id"), "txn_id", "payment_mode", "partner_bank",
        "txn_status", "amount_paid", "bank_payable", "customer_payable")


def refund_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed payments of both feeds that the customer made again within an hour, and what was charged on them."""
    return settle(paid_again(feed_transactions(both_feeds(spark, tables_dir)))).select(
        "file_path", "line_no", F.col("file_store").alias("store_id"), F.to_date("txn_timestamp").alias("txn_date"), "txn_id", "cust_id",
        "amount_paid", "bank_charge", "customer_charge", "paid_at")


def purchase_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store and day, purchases of both feeds paid at once, recovered by another attempt or lost."""
    return purchases_per_day(feed_transactions(both_feeds(spark, tables_dir)))


def missing_txn_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranges of transaction numbers missing from each feed file, with the file's rejected lines."""
    return missing_numbers(with_reject_reason(current_lines(feed_lines(spark, tables_dir))))


def settlement_controls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run date and store: lines read, settled, rejected by reason, routed, and
    the amount and charges settled -- the counts a run is signed off against.
    """
    return rp.settlement_controls(with_reject_reason(current_lines(feed_lines(spark, tables_dir))))


# --- per-row operators -------------------------------------------------------

def pos_feed_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The POS feed as a typed table of valid current lines."""
    return scan_feed(feed_lines(spark, tables_dir))


def run_date_scan(spark: SparkSession, tables_dir: str, run_date: date | str = date(2026, 3, 1)) -> DataFrame:
    """One run date's feed files, selected by the date in their names and tagged with it."""
    d = _day(run_date)
    rows = scan_feed(lines_of_day(feed_lines(spark, tables_dir), d))
    return rows.select(F.lit(d).alias("run_date"), *rows.columns)


def bank_charges(spark: SparkSession, tables_dir: str, rate: float = BANK_RATE, rounding: str = "float") -> DataFrame:
    """Bank charge and payable of every scanned transaction."""
    return with_bank_charges(pos_feed_scan(spark, tables_dir), rate, rounding).select(
        "file_path", "line_no", "amount_paid", "bank_charge", "bank_payable")


def customer_charges(spark: SparkSession, tables_dir: str, rate: float = CUSTOMER_RATE,
                     rounding: str = "float") -> DataFrame:
    """Customer charge and payable of every scanned transaction."""
    return with_customer_charges(pos_feed_scan(spark, tables_dir), rate, rounding).select(
        "file_path", "line_no", "amount_paid", "customer_charge", "customer_payable")


def bank_routed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scanned transactions a partner bank settles."""
    scanned = pos_feed_scan(spark, tables_dir)
    return scanned.where(routed_condition(F.col("payment_mode"), F.col("partner_bank"))).select(
        "file_path", "line_no", "payment_mode", "partner_bank", "amount_paid")


def _blank_null(df: DataFrame, col: str) -> DataFrame:
    return df.withColumn(col, F.nullif(F.col(col), F.lit("")))


def cash_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cash flag of every scanned transaction."""
    rows = _blank_null(pos_feed_scan(spark, tables_dir), "payment_mode")
    return with_cash_flag(rows).select("file_path", "line_no", "payment_mode", "is_cash")


def kiosk_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The self-kiosk flag of every scanned transaction."""
    rows = _blank_null(pos_feed_scan(spark, tables_dir), "terminal_id")
    return with_kiosk_flag(rows).select("file_path", "line_no", "terminal_id", "is_self_kiosk")


def bank_present(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scanned transactions that carry a bank value ('NA' included)."""
    rows = _blank_null(pos_feed_scan(spark, tables_dir), "partner_bank")
    return bank_present_op(rows).select("file_path", "line_no", "partner_bank")


def txn_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transaction timestamp of every current 120-character line, NULL and not
    ok where the date or time is impossible.
    """
    lines = current_lines(feed_lines(spark, tables_dir)).where(F.length("record") == FEED_WIDTH)
    parsed = with_txn_timestamp(parse_fields(lines), strict=False)
    return parsed.select("file_path", "line_no", "txn_date", "txn_time", "txn_timestamp",
                         F.col("txn_timestamp").isNotNull().alias("ok"))


def rounding_mode_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions whose charge or payable differs between the settlement's float
    rounding and exact decimal rounding, per rate.
    """
    scanned = pos_feed_scan(spark, tables_dir).select("file_path", "line_no", "amount_paid")
    a = F.col("amount_paid")
    per_rate = []
    for rate in (BANK_RATE, CUSTOMER_RATE):
        per_rate.append(F.struct(
            F.lit(Decimal(str(rate))).cast("decimal(4,3)").alias("rate"),
            cents_to_decimal(float_charge_cents(a, rate)).alias("float_charge"),
            cents_to_decimal(exact_charge_cents(a, rate)).alias("exact_charge"),
            cents_to_decimal(float_payable_cents(a, rate)).alias("float_payable"),
            cents_to_decimal(exact_payable_cents(a, rate)).alias("exact_payable"),
        ))
    rows = scanned.select("file_path", "line_no", "amount_paid", F.explode(F.array(*per_rate)).alias("r"))
    differs = (F.col("r.float_charge") != F.col("r.exact_charge")) | (F.col("r.float_payable") != F.col("r.exact_payable"))
    return rows.where(differs).select("file_path", "line_no", "r.rate", "amount_paid", "r.float_charge",
                                      "r.exact_charge", "r.float_payable", "r.exact_payable")


def exported_lines(rows: DataFrame) -> DataFrame:
    """Transaction rows written back as 120-character feed lines.

    The line comes out of a generator, which filters on it can't pass: they would otherwise be
    checked on rows that a filter of ``rows`` removes, and a NULL amount there stops the job.
    """
    return rows.select("file_path", "line_no", F.explode(F.array(feed_line())).alias("line"))


def pos_feed_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scanned transactions written back as 120-character feed lines."""
    return exported_lines(pos_feed_scan(spark, tables_dir))


def write_pos_feed(rows: DataFrame, path: str) -> None:
    """Export transaction rows as feed files, one folder per run date and store, in line order."""
    tagged = rows.select(date_in_name(F.col("file_path"), "POS_TXN_", ".DAT").alias("run_date"),
                         parent_folder(F.col("file_path")).alias("store_id"), "line_no",
                         feed_line().alias("line"))
    write_extract(tagged, path, ["run_date", "store_id"])


# Lake text widths checked before export, by field name (the lake extract's layout).
LAKE_WIDTHS = dict(LAKE_TEXT + LAKE_TAIL)
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"


def export_field_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields of current feed lines that could not be written into the lake layout.

    A line one character too long carries a seven-character store id, so its
    later fields start one character later. Problems: 'too_wide' text, and for
    amount_paid 'null', 'not_numeric' or 'negative'.
    """
    lines = current_lines(feed_lines(spark, tables_dir))
    rec = F.col("record")
    shifted = F.length(rec) == FEED_WIDTH + 1
    checks = []
    for name, start, end in FEED_FIELDS:
        if name == "amount_paid_2":
            continue
        if name in ("txn_date", "txn_time"):
            value = strip_ws(cut(rec, start, end))
        elif name == "store_id":
            value = strip_ws(F.when(shifted, cut(rec, start, end + 1)).otherwise(cut(rec, start, end)))
        else:
            value = strip_ws(F.when(shifted, cut(rec, start + 1, end + 1)).otherwise(cut(rec, start, end)))
        if name == "amount_paid":
            problem = (F.when(value == "", F.lit("null"))
                       .when(~value.rlike(PLAIN_DECIMAL), F.lit("not_numeric"))
                       .when(value.startswith("-") & value.rlike(r"[1-9]"), F.lit("negative")))
        else:
            problem = F.when(F.length(value) > LAKE_WIDTHS[name], F.lit("too_wide"))
        checks.append(F.struct(F.lit(name).alias("field"), problem.alias("problem")))
    found = lines.select("file_path", "line_no", F.explode(F.array(*checks)).alias("c"))
    return found.where(F.col("c.problem").isNotNull()).select("file_path", "line_no", "c.field", "c.problem")
