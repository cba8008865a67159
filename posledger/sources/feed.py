"""The POS feed: 120-character transaction records, one file per store and day.

A landing system stores each delivered file line as one row of
``pos_feed_lines`` (file_path, delivery_id, arrived_at, line_no, record). A file
may be delivered again with corrections; only its latest delivery is current.
A line stored twice in one delivery counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from posledger.functions.dates import parse_timestamp
from posledger.functions.money import parse_explicit_decimal
from posledger.functions.paths import date_in_name, parent_folder
from posledger.functions.text import blank_to_null, cut, strip_ws

# Feed record layout: name, 0-based start, end (half-open). One space separates
# fields; the record ends with three spaces.
FEED_FIELDS = [
    ("txn_date", 0, 10),
    ("txn_time", 11, 19),
    ("store_id", 20, 26),
    ("terminal_id", 27, 31),
    ("txn_id", 32, 44),
    ("cust_id", 45, 55),
    ("payment_mode", 56, 66),
    ("partner_bank", 67, 82),
    ("amount_paid", 83, 92),
    ("amount_paid_2", 93, 102),
    ("currency_code", 103, 106),
    ("txn_status", 107, 117),
]
FEED_WIDTH = 120
FEED_TEXT = [name for name, _, _ in FEED_FIELDS if not name.startswith("amount")]
FEED_MONEY = ["amount_paid", "amount_paid_2"]
FEED_SPAN = {name: (start, end) for name, start, end in FEED_FIELDS}

AMOUNT_SHAPE = r"^[0-9]{6}\.[0-9]{2}$"


def latest_deliveries(lines: DataFrame) -> DataFrame:
    """The current delivery of each file: greatest arrived_at, then delivery_id.

    One row per file_path. Deliveries are first reduced to one row each with a
    hash aggregate that combines map-side, so the per-file choice runs over a
    table of deliveries, not of lines.
    """
    deliveries = lines.select("file_path", "delivery_id", "arrived_at").distinct()
    return deliveries.groupBy("file_path").agg(
        F.max_by("delivery_id", F.struct("arrived_at", "delivery_id")).alias("delivery_id")
    )


LINE_COLUMNS = ["file_path", "delivery_id", "line_no", "record"]
#: Feed lines that one task sorts.
TASK_LINES = 200_000


def line_tasks(lines: DataFrame) -> int:
    """How many tasks should share the lines, so that a longer feed takes more tasks, not larger ones."""
    return lines.sparkSession.sparkContext.defaultParallelism + lines.count() // TASK_LINES


def current_lines(lines: DataFrame) -> DataFrame:
    """Lines of each file's latest delivery, a line stored twice kept once.

    The semi-join lets adaptive execution broadcast the per-file table when it
    proves small at runtime and fall back to a (skew-split) sort-merge join
    otherwise. Copies are identical in every column. Lines are then dealt by their
    number, too, so that a large file spreads over many tasks, and sorted, so that
    copies follow each other and no task holds a hash table of all its lines. The
    lines are counted first: a longer feed takes more tasks, not larger ones.
    """
    latest = latest_deliveries(lines).select("delivery_id")
    current = lines.select(*LINE_COLUMNS).join(latest, "delivery_id", "left_semi").repartition(line_tasks(lines), "delivery_id", "line_no")
    copies = Window.partitionBy("line_no", "delivery_id", "file_path", "record").orderBy("line_no")
    return current.withColumn("copy", F.lag(F.lit(True)).over(copies)).where("copy is null").drop("copy")


def field(record: Column, name: str) -> Column:
    start, end = FEED_SPAN[name]
    return cut(record, start, end)


def timestamp_of(record: Column) -> Column:
    return parse_timestamp(strip_ws(field(record, "txn_date")), strip_ws(field(record, "txn_time")))


def reject_reason(record: Column) -> Column:
    """Why settlement must reject a feed line, NULL when it is valid.

    The first failing test wins: 'length' unless exactly 120 characters, then
    'timestamp' unless date and time are a real moment, then 'amount' unless
    both amounts are six digits, a point and two digits.
    """
    amounts_ok = field(record, "amount_paid").rlike(AMOUNT_SHAPE) & field(record, "amount_paid_2").rlike(AMOUNT_SHAPE)
    return (
        F.when(F.coalesce(F.length(record), F.lit(0)) != FEED_WIDTH, F.lit("length"))
        .when(timestamp_of(record).isNull(), F.lit("timestamp"))
        .when(~amounts_ok, F.lit("amount"))
    )


def with_reject_reason(lines: DataFrame) -> DataFrame:
    return lines.withColumn("reason", reject_reason(F.col("record")))


def parse_fields(lines: DataFrame, blanks_as_null: bool = False) -> DataFrame:
    """Cut a feed record into its fields, stripped of whitespace, case kept.

    Amounts become exact ``DECIMAL(9,2)``; they are never read as implied
    decimals. With ``blanks_as_null`` an empty text field is NULL, otherwise ''.
    """
    record = F.col("record")
    cols = {}
    for name in FEED_TEXT:
        value = strip_ws(field(record, name))
        cols[name] = F.nullif(value, F.lit("")) if blanks_as_null else value
    for name in FEED_MONEY:
        cols[name] = parse_explicit_decimal(field(record, name))
    return lines.withColumns(cols)


SCAN_COLUMNS = ["file_path", "line_no"] + [name for name, _, _ in FEED_FIELDS]


def valid_current_lines(lines: DataFrame) -> DataFrame:
    """Current feed lines that pass every record check."""
    return with_reject_reason(current_lines(lines)).where(F.col("reason").isNull()).drop("reason")


def scan_feed(lines: DataFrame) -> DataFrame:
    """The POS feed as a typed table: one row per valid current line.

    Text is stripped (tab and U+00A0 included) with an empty field kept as '';
    invalid lines are not rows here -- :func:`feed_rejects` reports them.
    """
    return parse_fields(valid_current_lines(lines)).select(*SCAN_COLUMNS)


def rejects_of(checked: DataFrame) -> DataFrame:
    """The rejected lines among current lines that carry their ``reason``."""
    return checked.where(F.col("reason").isNotNull()).select(
        "file_path", "line_no",
        date_in_name(F.col("file_path"), "POS_TXN_", ".DAT").alias("run_date"),
        parent_folder(F.col("file_path")).alias("store_id"),
        "reason", "record",
    )


def feed_rejects(lines: DataFrame) -> DataFrame:
    """Current feed lines that settlement must reject, with the first failing check."""
    return rejects_of(with_reject_reason(current_lines(lines)))


def repaired_lines(checked: DataFrame) -> DataFrame:
    """Lines rejected for their length that still hold a whole transaction, repaired.

    'comment' cuts what follows the 120th character; 'store_id' takes the seventh character out of the
    store id, if what is left is the store in the file's path. Returns the columns of
    ``checked`` with the repaired ``record`` and no reason, ``repair``, and ``delivered``, the line as it came.
    """
    record = F.col("record")
    repairs = F.array(
        F.struct(F.lit("comment").alias("repair"), cut(record, 0, FEED_WIDTH).alias("record")),
        F.struct(F.lit("store_id").alias("repair"),
                 F.when(F.length(record) == FEED_WIDTH + 1, F.concat(cut(record, 0, 26), F.substring(record, 28, FEED_WIDTH))).alias("record")))
    long = checked.where((F.col("reason") == "length") & (F.length(record) > FEED_WIDTH))
    tried = long.select("file_path", "delivery_id", "line_no", record.alias("delivered"), F.inline(repairs))
    own_store = strip_ws(field(record, "store_id")) == parent_folder(F.col("file_path"))
    return with_reject_reason(tried).where(F.col("reason").isNull() & ((F.col("repair") == "comment") | own_store))


def with_repairs(checked: DataFrame, repaired: DataFrame) -> DataFrame:
    """``checked`` with its repaired lines in place of the rejected ones."""
    return checked.join(repaired.select("file_path", "line_no"), ["file_path", "line_no"], "left_anti").select(*checked.columns).union(
        repaired.select(*checked.columns))


def transactions_of(checked: DataFrame) -> DataFrame:
    """Valid lines among current lines that carry their ``reason``, as transactions:
    text stripped with blanks as NULL, run date from the file name, the file's
    store, and the transaction timestamp.
    """
    parsed = parse_fields(checked.where(F.col("reason").isNull()).drop("reason"), blanks_as_null=True)
    path = F.col("file_path")
    return parsed.withColumns({
        "run_date": date_in_name(path, "POS_TXN_", ".DAT"),
        "file_store": parent_folder(path),
        "txn_timestamp": parse_timestamp(F.col("txn_date"), F.col("txn_time")),
    }).drop("record")


def feed_transactions(lines: DataFrame) -> DataFrame:
    """Valid current feed lines as transactions (see :func:`transactions_of`)."""
    return transactions_of(with_reject_reason(current_lines(lines)))


__all__ = [
    "FEED_FIELDS", "FEED_WIDTH", "current_lines", "latest_deliveries", "reject_reason",
    "parse_fields", "scan_feed", "feed_rejects", "feed_transactions", "valid_current_lines",
    "blank_to_null",
]
