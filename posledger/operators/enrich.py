"""Cleaning and enrichment of transaction rows: timestamp, trimmed text, flags."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from posledger.functions.dates import parse_timestamp, require_timestamp
from posledger.sources.copybook import column_name

# Payment modes that are not cash, and terminals staffed by a cashier.
NON_CASH_MODES = ("UPI", "CARD")
STAFFED_TERMINALS = ("T01", "T02")


def with_txn_timestamp(df: DataFrame, strict: bool = True, date_col: str = "txn_date",
                       time_col: str = "txn_time", out: str = "txn_timestamp") -> DataFrame:
    """Combine the date and time strings into a ``TIMESTAMP_NTZ``, keeping both.

    With ``strict`` an impossible date or time stops the job; otherwise it is NULL.
    The session time zone plays no part.
    """
    build = require_timestamp if strict else parse_timestamp
    return df.withColumn(out, build(F.col(date_col), F.col(time_col)))


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def trim_text(df: DataFrame, columns: Iterable[str] | None = None,
              exclude: Iterable[str] = ()) -> DataFrame:
    """Strip leading and trailing spaces of text columns, empty becoming NULL.

    All string columns unless ``columns`` names some. Inner spaces and case are
    kept, and applying it twice equals applying it once.
    """
    skip = set(exclude)
    names = [c for c in (columns if columns is not None else string_columns(df)) if c not in skip]
    return df.withColumns({c: F.nullif(F.trim(F.col(c)), F.lit("")) for c in names})


def with_cash_flag(df: DataFrame, non_cash: Iterable[str] = NON_CASH_MODES,
                   mode: str = "payment_mode") -> DataFrame:
    """``is_cash`` 'N' for the listed modes (exact match), otherwise 'Y', NULL included."""
    return df.withColumn(
        "is_cash",
        F.when(F.col(mode).isin(list(non_cash)), F.lit("N")).otherwise(F.lit("Y")),
    )


def with_kiosk_flag(df: DataFrame, staffed: Iterable[str] = STAFFED_TERMINALS,
                    terminal: str = "terminal_id") -> DataFrame:
    """``is_self_kiosk`` 'N' for the staffed terminals, otherwise 'Y', NULL included."""
    return df.withColumn(
        "is_self_kiosk",
        F.when(F.col(terminal).isin(list(staffed)), F.lit("N")).otherwise(F.lit("Y")),
    )


def bank_present(df: DataFrame, bank: str = "partner_bank") -> DataFrame:
    """Drop rows without a bank value; the 'NA' code is a value and stays."""
    return df.where(F.col(bank).isNotNull())


def silver_rows(bronze: DataFrame) -> DataFrame:
    """Clean and enrich bronze rows: trimmed text with blanks as NULL, the
    transaction timestamp (an impossible one stops the job) and both flags.
    """
    trimmed = trim_text(bronze)
    return with_kiosk_flag(with_cash_flag(with_txn_timestamp(trimmed, strict=True)))


def normalize_columns(df: DataFrame) -> DataFrame:
    """Column names lower-cased with '-' as '_' (``TXN-DATE`` becomes ``txn_date``),
    the form layout field names take as columns.
    """
    return df.toDF(*[column_name(c) for c in df.columns])
