"""Lake extracts: 127-character settled records, read into the bronze table.

Lines come from ``lake_lines`` (file_path, line_no, record), one file per store
and run date named ``RAW_POS_DATALAKE_<yyyyMMdd>.TXT``. Their layout is the
``raw_pos_datalake`` copybook.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posledger.functions.dates import parse_timestamp
from posledger.functions.paths import date_in_name
from posledger.functions.text import cut, strip_ws
from posledger.sources.copybook import LayoutField, record_width
from posledger.sources.fixed_width import distinct_lines, field_columns

LAKE_LAYOUT = "raw_pos_datalake"
LAKE_WIDTH = 127
LAKE_PREFIX, LAKE_SUFFIX = "RAW_POS_DATALAKE_", ".TXT"


def _span(layout: Sequence[LayoutField], column: str) -> tuple[int, int]:
    for f in layout:
        if f.column == column:
            return f.offset, f.offset + f.width
    raise ValueError(f"layout has no field {column}")


def check_lake_layout(layout: Sequence[LayoutField]) -> None:
    width = record_width(layout)
    if width != LAKE_WIDTH:
        raise ValueError(f"the lake layout gives {width} characters, not {LAKE_WIDTH}")


def lake_reject_reason(layout: Sequence[LayoutField]):
    """Why the bronze load rejects a lake line, NULL when valid.

    'length' unless exactly the layout's width, then 'amount' unless every money
    field is all digits, then 'timestamp' unless date and time are a real moment.
    """
    rec = F.col("record")
    money_ok = F.lit(True)
    for f in layout:
        if f.kind == "implied" and not f.is_filler:
            money_ok = money_ok & cut(rec, f.offset, f.offset + f.width).rlike(f"^[0-9]{{{f.width}}}$")
    d0, d1 = _span(layout, "txn_date")
    t0, t1 = _span(layout, "txn_time")
    ts = parse_timestamp(strip_ws(cut(rec, d0, d1)), strip_ws(cut(rec, t0, t1)))
    return (F.when(F.coalesce(F.length(rec), F.lit(0)) != record_width(layout), F.lit("length"))
            .when(~money_ok, F.lit("amount"))
            .when(ts.isNull(), F.lit("timestamp")))


def lake_rejects(lines: DataFrame, layout: Sequence[LayoutField]) -> DataFrame:
    """Lake lines the bronze load must reject, with the first failing check."""
    return (distinct_lines(lines)
            .withColumn("reason", lake_reject_reason(layout))
            .where(F.col("reason").isNotNull())
            .select("file_path", "line_no", "reason", "record"))


def bronze_rows(lines: DataFrame, layout: Sequence[LayoutField]) -> DataFrame:
    """Valid lake lines as typed bronze rows.

    source_file, run_date (from the file name), _row_id (line_no - 1), then
    the layout's fields: text exactly as cut (padding kept, nothing trimmed),
    money as digits / 100. Currency and status are kept as found.
    """
    check_lake_layout(layout)
    rec = F.col("record")
    valid = distinct_lines(lines).where(lake_reject_reason(layout).isNull())
    return valid.select(
        F.col("file_path").alias("source_file"),
        date_in_name(F.col("file_path"), LAKE_PREFIX, LAKE_SUFFIX).alias("run_date"),
        (F.col("line_no") - F.lit(1)).cast("bigint").alias("_row_id"),
        *[c.cast("decimal(9,2)").alias(n) if n in ("amount_paid", "bank_payable", "customer_payable") else c.alias(n)
          for n, c in field_columns(layout, rec).items()],
    )
