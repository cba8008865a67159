"""Lake extracts through bronze, silver and gold; layouts; lake audits.

Query functions take ``(spark, tables_dir)``. Those that are jobs -- they write
a layer -- write below a fresh folder of the session's shared folder (or the
``out_dir`` given) and return what they wrote, read back.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posledger.functions.money import implied_digits
from posledger.functions.paths import bank_in_name, date_in_name
from posledger.functions.text import cut
from posledger.operators import reconcile as rc
from posledger.operators import summaries as gold
from posledger.operators.enrich import silver_rows, trim_text as trim_text_op
from posledger.operators.ordinal import line_block, with_ordinal
from posledger.operators.profile import profile_columns
from posledger.operators.settlement import BANK_RATE, CUSTOMER_RATE, charge_columns, routed_condition
from posledger.plans.common import bank_lines, copybooks, lake_lines
from posledger.session import new_work_dir, shared_dir
from posledger.sinks.layers import csv_header_line, gold_database, publish, write_csv, write_csv_days, write_days
from posledger.sources import copybook as cb
from posledger.sources.fixed_width import distinct_lines, implied_value, read_fixed_width, read_text_lines
from posledger.sources.lake import LAKE_LAYOUT, bronze_rows, lake_reject_reason, lake_rejects
from posledger.sources.tables import read_table

BANK_LAYOUT = "bank_settlement"

BRONZE_SCHEMA = (
    "source_file STRING, run_date DATE, _row_id BIGINT, txn_date STRING, txn_time STRING, store_id STRING, "
    "terminal_id STRING, txn_id STRING, cust_id STRING, payment_mode STRING, partner_bank STRING, "
    "amount_paid DECIMAL(9,2), bank_payable DECIMAL(9,2), customer_payable DECIMAL(9,2), "
    "currency_code STRING, txn_status STRING"
)
SILVER_SCHEMA = BRONZE_SCHEMA + ", txn_timestamp TIMESTAMP_NTZ, is_cash STRING, is_self_kiosk STRING"


# --- layouts ---------------------------------------------------------------

def copybook_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every copybook layout resolved into fields with offset, width and kind."""
    return cb.copybook_fields(copybooks(spark, tables_dir))


def normalize_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column names of every layout's non-FILLER fields."""
    return cb.normalize_names(copybooks(spark, tables_dir))


def layout_scan(spark: SparkSession, tables_dir: str, layout_name: str = BANK_LAYOUT,
                table: str = "bank_lines") -> DataFrame:
    """A line table read as typed rows by a copybook layout (bank extracts by default)."""
    layout = cb.layout_of(copybooks(spark, tables_dir), layout_name)
    return read_fixed_width(distinct_lines(read_table(spark, tables_dir, table)), layout)


def lake_layout(spark: SparkSession, tables_dir: str) -> list[cb.LayoutField]:
    return cb.layout_of(copybooks(spark, tables_dir), LAKE_LAYOUT)


# --- bronze ------------------------------------------------------------------

def bronze_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lake lines as typed bronze rows (not written)."""
    return bronze_rows(lake_lines(spark, tables_dir), lake_layout(spark, tables_dir))


LAKE_QUARANTINE_SCHEMA = "file_path STRING, line_no BIGINT, reason STRING, record STRING, run_date DATE"


def days_named(lines: DataFrame) -> set[date | None]:
    """The run dates in the names of the lake files that ``lines`` come from."""
    named = date_in_name(F.col("file_path"), "RAW_POS_DATALAKE_", ".TXT")
    return {r[0] for r in lines.select(named).distinct().collect()}


def write_lake_quarantine(lines: DataFrame, layout: list[cb.LayoutField], path: str,
                          run_date: date | None = None) -> None:
    """Write the lake lines the bronze load rejects, with file, line and reason,
    per run date (from the file name), replacing only the days of these files, or ``run_date``."""
    rejects = lake_rejects(lines, layout).withColumn(
        "run_date", date_in_name(F.col("file_path"), "RAW_POS_DATALAKE_", ".TXT"))
    write_days(rejects, path, days=[run_date] if run_date else days_named(lines))


def lake_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lake lines the bronze load rejects, with the reason, written per run date and read back."""
    path = f"{out_dir or new_work_dir(spark, 'lake-quarantine')}/lake_quarantine"
    write_lake_quarantine(lake_lines(spark, tables_dir), lake_layout(spark, tables_dir), path)
    return spark.read.schema(LAKE_QUARANTINE_SCHEMA).parquet(path).select("file_path", "line_no", "reason", "record")


def lake_lines_of_day(lines: DataFrame, run_date: date | None) -> DataFrame:
    """Lake lines of the files named for ``run_date`` (all files when None)."""
    if run_date is None:
        return lines
    return lines.where(F.col("file_path").endswith(f"RAW_POS_DATALAKE_{run_date:%Y%m%d}.TXT"))


def run_bronze(spark: SparkSession, lines: DataFrame, layout: list[cb.LayoutField], out_dir: str,
               run_date: date | None = None) -> DataFrame:
    """Load lake lines into bronze and quarantine, per run date, replacing only those days.

    With a ``run_date``, exactly that day is loaded and replaced. A day whose files have no valid
    line any more, or that has no files, ends up empty. Returns the bronze table as written.
    """
    lines = lake_lines_of_day(lines, run_date)
    write_days(bronze_rows(lines, layout), f"{out_dir}/bronze", days=[run_date] if run_date else days_named(lines))
    write_lake_quarantine(lines, layout, f"{out_dir}/lake_quarantine", run_date)
    return spark.read.schema(BRONZE_SCHEMA).parquet(f"{out_dir}/bronze")


def bronze_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load every lake extract into the bronze table, one row per valid line."""
    out_dir = out_dir or new_work_dir(spark, "bronze")
    return run_bronze(spark, lake_lines(spark, tables_dir), lake_layout(spark, tables_dir), out_dir).select(
        *[f.split(" ")[0] for f in BRONZE_SCHEMA.split(", ")])


def row_ordinal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each lake line's 0-based position among the distinct lines of its file."""
    lines = lake_lines(spark, tables_dir).select("file_path", "line_no").distinct()
    return with_ordinal(lines, ["file_path"], [line_block(F.col("line_no"))], ["line_no"], name="_row_id")


# --- silver ------------------------------------------------------------------

def silver_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows cleaned and enriched (not written)."""
    return silver_rows(bronze_table(spark, tables_dir))


def trim_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze text stripped of spaces, blanks as NULL."""
    return trim_text_op(bronze_table(spark, tables_dir)).select(
        "source_file", "_row_id", "terminal_id", "txn_id", "payment_mode", "partner_bank", "currency_code",
        "txn_status")


def run_silver(spark: SparkSession, bronze: DataFrame, out_dir: str,
               days: Collection[date | None] = (), run_date: date | None = None) -> DataFrame:
    """Write silver per run date, keeping all other days; return silver as written.

    Days of ``days`` that ``bronze`` lacks end up empty. With a ``run_date``, exactly that
    day is taken from ``bronze`` and replaced.
    """
    if run_date:
        bronze, days = bronze.where(F.col("run_date") == F.lit(run_date)), [run_date]
    write_days(silver_rows(bronze), f"{out_dir}/silver", days=days)
    return spark.read.schema(SILVER_SCHEMA).parquet(f"{out_dir}/silver")


def silver_transform(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean and enrich every bronze row into the silver table."""
    out_dir = out_dir or new_work_dir(spark, "silver")
    return run_silver(spark, bronze_table(spark, tables_dir), out_dir, days_named(lake_lines(spark, tables_dir))).select(
        *[f.split(" ")[0] for f in SILVER_SCHEMA.split(", ")])


def silver_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field of silver profiled per month of the run date."""
    fields = [f.split(" ")[0] for f in BRONZE_SCHEMA.split(", ")][3:]
    return profile_columns(silver_table(spark, tables_dir), fields, F.trunc("run_date", "month")).withColumnRenamed("part", "month")


LAYER_COLUMNS = ["source_file", "_row_id", "run_date", "txn_id", "amount_paid", "bank_payable", "customer_payable",
                 "txn_status"]


def load_lake_day(spark: SparkSession, lines: DataFrame, layout: list[cb.LayoutField], out_dir: str,
                  run_date: date | None = None) -> None:
    """Load lake files through bronze and silver: one run date, or every one that has files.

    Rows and quarantined lines of that date are replaced, even by none; other dates keep theirs.
    """
    days = [run_date] if run_date else days_named(lines)
    run_silver(spark, run_bronze(spark, lines, layout, out_dir, run_date), out_dir, days, run_date)


def layer_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """What bronze and silver hold, row by row, with the ``layer`` first."""
    layers = [spark.read.schema(schema).parquet(f"{out_dir}/{layer}").select(F.lit(layer).alias("layer"), *LAYER_COLUMNS)
              for layer, schema in (("bronze", BRONZE_SCHEMA), ("silver", SILVER_SCHEMA))]
    return layers[0].union(layers[1])


#: What a faulty settlement run left of a transaction's status: its fifth to seventh character, as the currency.
STATUS_BY_CURRENCY = {"ESS": "SUCCESS", "ED": "FAILED"}
REPAIRED_SCHEMA = f"{SILVER_SCHEMA}, repaired BOOLEAN"


def with_status_restored(silver: DataFrame) -> DataFrame:
    """Silver rows with a lost ``txn_status`` restored from the currency, and ``repaired`` where that was done, now or before."""
    lost = F.col("txn_status").isNull() & F.coalesce(F.col("currency_code").isin(list(STATUS_BY_CURRENCY)), F.lit(False))
    status = F.when(F.col("currency_code") == "ESS", F.lit(STATUS_BY_CURRENCY["ESS"])).otherwise(F.lit(STATUS_BY_CURRENCY["ED"]))
    return silver.withColumns({"txn_status": F.when(lost, status).otherwise(F.col("txn_status")), "restored": lost,
                               "repaired": F.coalesce("repaired", F.lit(False)) | lost})


def repair_status(spark: SparkSession, out_dir: str) -> DataFrame:
    """Restore lost statuses in the silver table of ``out_dir`` and return it, with ``repaired``.

    Only run dates with a row to restore are rewritten, from a checkpoint of their new
    content; doing it again rewrites none.
    """
    shared_dir(spark)
    silver = with_status_restored(spark.read.schema(REPAIRED_SCHEMA).parquet(f"{out_dir}/silver"))
    days = [r[0] for r in silver.where("restored").select("run_date").distinct().collect()]
    if days:
        known = F.col("run_date").isin([d for d in days if d]) | (F.col("run_date").isNull() & F.lit(None in days))
        write_days(silver.where(known).drop("restored").checkpoint(), f"{out_dir}/silver")
    return spark.read.schema(REPAIRED_SCHEMA).parquet(f"{out_dir}/silver").withColumn("repaired", F.coalesce("repaired", F.lit(False)))


def lake_status_repair(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Silver of every lake extract with the transaction statuses that a faulty run lost."""
    out_dir = out_dir or new_work_dir(spark, "status-repair")
    run_silver(spark, bronze_table(spark, tables_dir), out_dir)
    return repair_status(spark, out_dir).select("source_file", "_row_id", "run_date", "store_id", "txn_id", "amount_paid", "bank_payable",
                                                "customer_payable", "txn_status", "repaired")


# --- gold --------------------------------------------------------------------

def daily_store_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions, amount and payables per transaction date and store."""
    return gold.daily_store_sales(silver_table(spark, tables_dir))


def payment_mode_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions and amount per payment mode."""
    return gold.payment_mode_summary(silver_table(spark, tables_dir))


def cash_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions and amount per cash flag."""
    return gold.cash_summary(silver_table(spark, tables_dir))


def kiosk_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions and amount per self-kiosk flag."""
    return gold.kiosk_summary(silver_table(spark, tables_dir))


def bank_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions and bank payable per partner bank, 'NA' included."""
    return gold.bank_summary(silver_table(spark, tables_dir))


def run_gold(spark: SparkSession, silver: DataFrame, database: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Publish the five summaries as catalog tables, each replaced whole and sorted
    by its keys; return them read back in one row form.
    """
    db = gold_database(spark, database or "posledger_gold")
    shared_dir(spark)
    # One pass over silver for all five tables: the shared aggregate is small (one
    # row per date, store, mode, flags and bank) and is checkpointed before the
    # five writes, which would otherwise each read silver again.
    base = gold.shared_aggregate(silver).checkpoint(eager=True)
    tables = {name: gold.sorted_summary(name, t) for name, t in gold.summaries(silver, base).items()}
    publish(tables, db, fmt)
    return gold.as_rows({name: spark.table(f"`{db}`.`{name}`") for name in gold.SUMMARY_NAMES})


def gold_summaries(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Silver of every lake extract summarised and published as five gold tables.

    Silver is written and read back with its declared schema (never inferred)
    before the summaries are computed.
    """
    silver = run_silver(spark, bronze_table(spark, tables_dir), new_work_dir(spark, "silver"))
    return run_gold(spark, silver, database)


def gold_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five gold tables published to the catalog and read back."""
    return gold_summaries(spark, tables_dir)


def summary_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store-day summary in published order with its 1-based position.

    Positions come from the bucketed ordinal (one bucket per date) instead of a
    window over the whole table.
    """
    daily = gold.daily_store_sales(silver_table(spark, tables_dir))
    ranked = with_ordinal(daily, [], [F.col("txn_date")], [F.col("txn_date").asc_nulls_first(),
                                                          F.col("store_id").asc_nulls_first()],
                          name="position", start=1)
    return ranked.select("position", "txn_date", "store_id", "total_txns").orderBy("position")


# --- CSV layers --------------------------------------------------------------

BRONZE_CSV_COLUMNS = ["_row_id", "txn_date", "txn_time", "store_id", "terminal_id", "txn_id", "cust_id",
                      "payment_mode", "partner_bank", "amount_paid", "bank_payable", "customer_payable",
                      "currency_code", "txn_status"]


BRONZE_CSV_HEADER = [""] + BRONZE_CSV_COLUMNS[1:]


def write_bronze_csv(bronze: DataFrame, path: str, days: Collection[date | None] = ()) -> None:
    """One headed CSV per run date: an empty first header cell over the row ordinal,
    then the bronze columns; padding kept; records in ``_row_id`` order. Days of ``days``
    that ``bronze`` lacks end up empty.
    """
    write_csv_days(bronze, path, BRONZE_CSV_COLUMNS, order=["_row_id", "source_file"], header=BRONZE_CSV_HEADER, days=days)


def read_csv_records(spark: SparkSession, path: str, header: str) -> DataFrame:
    """Data records of a day-partitioned CSV folder as text: run_date, record_no
    (1-based, in file order across the day's part files) and csv_record. Lines
    equal to ``header`` -- the first line of each part file -- are skipped.
    """
    lines = read_text_lines(spark, path).where(F.col("record") != F.lit(header)).withColumn(
        "run_date", F.to_date(F.regexp_extract("file_path", r"run_date=([0-9-]{10})", 1)))
    ranked = with_ordinal(lines, ["run_date"], [F.col("file_path"), F.col("block_start")], ["scan_id"],
                          name="record_no", start=1)
    return ranked.select("run_date", "record_no", F.col("record").alias("csv_record"))


def bronze_csv_sink(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bronze written as one headed CSV per run date, read back as text records."""
    out_dir = out_dir or new_work_dir(spark, "bronze-csv")
    days = days_named(lake_lines(spark, tables_dir))
    write_bronze_csv(bronze_table(spark, tables_dir), f"{out_dir}/bronze_csv", days)
    return read_csv_records(spark, f"{out_dir}/bronze_csv", csv_header_line(BRONZE_CSV_HEADER))


DECLARED_BRONZE_CSV = (
    "_row_id BIGINT, txn_date STRING, filler STRING, txn_time STRING, store_id STRING, terminal_id STRING, "
    "txn_id STRING, cust_id STRING, payment_mode STRING, partner_bank STRING, amount_paid DECIMAL(9,2), "
    "bank_payable DECIMAL(9,2), customer_payable DECIMAL(9,2), currency_code STRING, txn_status STRING"
)


def read_bronze_csv(spark: SparkSession, path: str) -> DataFrame:
    """A headed bronze CSV folder read with the declared fifteen-column schema, bound
    by position (header names ignored); an empty cell reads as NULL.
    """
    return (spark.read.schema(DECLARED_BRONZE_CSV).options(header="true", enforceSchema="true",
                                                         ignoreLeadingWhiteSpace="false",
                                                         ignoreTrailingWhiteSpace="false")
            .csv(path))


def csv_scan_declared(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bronze written as fifteen-column CSV (with an empty filler) and read back by position."""
    out_dir = out_dir or new_work_dir(spark, "bronze-csv15")
    bronze = bronze_table(spark, tables_dir)
    cols = [c.split(" ")[0] for c in DECLARED_BRONZE_CSV.split(", ")]
    fifteen = bronze.select("run_date", "source_file",
                            *[F.lit(None).cast("string").alias(c) if c == "filler" else F.col(c) for c in cols])
    write_csv_days(fifteen, f"{out_dir}/bronze_csv", cols, order=["_row_id", "source_file"], header=[""] + cols[1:])
    return read_bronze_csv(spark, f"{out_dir}/bronze_csv").select(*cols)


def silver_csv_sink(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Silver written as headed CSV replacing the folder, read back with the declared schema."""
    out_dir = out_dir or new_work_dir(spark, "silver-csv")
    write_csv(silver_table(spark, tables_dir), f"{out_dir}/silver_csv")
    silver = (spark.read.schema(SILVER_SCHEMA).options(header="true", ignoreLeadingWhiteSpace="false",
                                                      ignoreTrailingWhiteSpace="false")
              .csv(f"{out_dir}/silver_csv"))
    return silver.select("source_file", "_row_id", "txn_timestamp", "amount_paid", "is_cash", "is_self_kiosk",
                         "txn_status")


def csv_scan_inferred(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Silver written as headed CSV and read back inferring column types, for
    consumers that read the CSV layer without a schema. Inference reads the data
    twice and guesses money as double; the jobs here use
    :func:`silver_csv_sink`'s declared schema instead.
    """
    out_dir = out_dir or new_work_dir(spark, "silver-csv")
    write_csv(silver_table(spark, tables_dir), f"{out_dir}/silver_csv")
    # Timestamps are only what has a date: a bare time would become one of the day of the run.
    return (spark.read.options(header="true", inferSchema="true", timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSS",
                               timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSS")
            .csv(f"{out_dir}/silver_csv"))


# --- audits ------------------------------------------------------------------

def implied_decimal_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money fields of valid lake lines decoded to decimals and encoded back to nine digits."""
    layout = lake_layout(spark, tables_dir)
    lines = lake_lines(spark, tables_dir)
    valid = distinct_lines(lines).where(lake_reject_reason(layout).isNull())
    money = [f for f in layout if f.kind == "implied" and not f.is_filler]
    stacked = valid.select("file_path", "line_no", F.explode(F.array(*[
        F.struct(F.lit(f.column).alias("field"),
                 implied_value(cut(F.col("record"), f.offset, f.offset + f.width), f.width)
                 .cast("decimal(9,2)").alias("value"))
        for f in money])).alias("m"))
    return stacked.select("file_path", "line_no", "m.field", "m.value",
                          implied_digits(F.col("m.value"), F.col("m.field")).alias("encoded"))


def lake_settlement_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows whose stored payables disagree with recomputed ones, or whose
    currency or status is corrupt.
    """
    silver = silver_table(spark, tables_dir)
    _, bank_expected = charge_columns(F.col("amount_paid"), BANK_RATE)
    _, cust_expected = charge_columns(F.col("amount_paid"), CUSTOMER_RATE)
    audited = silver.select("source_file", "_row_id", "currency_code", "txn_status",
                            F.col("bank_payable").alias("stored_bank_payable"),
                            bank_expected.alias("expected_bank_payable"),
                            F.col("customer_payable").alias("stored_customer_payable"),
                            cust_expected.alias("expected_customer_payable"))
    problems = F.concat_ws(",", F.array_compact(F.array(
        F.when(~F.col("stored_bank_payable").eqNullSafe(F.col("expected_bank_payable")), F.lit("bank_payable")),
        F.when(~F.col("stored_customer_payable").eqNullSafe(F.col("expected_customer_payable")),
               F.lit("customer_payable")),
        F.when(~F.col("currency_code").eqNullSafe("INR"), F.lit("currency")),
        F.when(~F.coalesce(F.col("txn_status").isin("SUCCESS", "FAILED"), F.lit(False)), F.lit("status")),
    )))
    return (audited.withColumn("problems", problems).where(F.col("problems") != "")
            .select("source_file", "_row_id", "problems", "stored_bank_payable", "expected_bank_payable",
                    "stored_customer_payable", "expected_customer_payable"))


def reconciliation_sides(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The two sides of the bank reconciliation: routed lake rows (trimmed bronze)
    and the banks' returned lines read by the bank layout, keyed by store, run
    date (from the file name) and transaction.
    """
    lake = trim_text_op(bronze_table(spark, tables_dir))
    lake = lake.where(routed_condition(F.col("payment_mode"), F.col("partner_bank")))
    layout = cb.layout_of(copybooks(spark, tables_dir), BANK_LAYOUT)
    bank = read_fixed_width(distinct_lines(bank_lines(spark, tables_dir)), layout, check_layout=False)
    bank = trim_text_op(bank, ["txn_id", "store_id"]).select(
        "store_id", date_in_name(F.col("file_path"), r"BANK_.*_", ".DAT").alias("run_date"), "txn_id",
        bank_in_name(F.col("file_path")).alias("partner_bank"), "amount_paid", "bank_charge", "bank_payable")
    return lake.select("store_id", "run_date", "txn_id", "partner_bank", "amount_paid", "bank_payable"), bank


def bank_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Banks' returned lines matched against the routed lake lines by store, run
    date and transaction; every missing, extra or differing transaction.
    """
    return rc.reconcile_banks(*reconciliation_sides(spark, tables_dir))


def reconciliation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bank, month and reconciliation status (matched included): keys and
    the amounts each side reports, to follow each bank's error rate.
    """
    return rc.reconciliation_summary(rc.pair_sides(*reconciliation_sides(spark, tables_dir)))
