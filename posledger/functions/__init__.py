"""Column expressions shared by readers, writers and reports.

All of them are built from ``pyspark.sql.functions`` so they stay inside the JVM
and inside whole-stage code generation; none evaluates Python per row.
"""

from posledger.functions.text import blank_to_null, cut, pad_text, strip_ws, WHITESPACE
from posledger.functions.money import (
    cents_to_decimal,
    exact_charge_cents,
    exact_payable_cents,
    float_charge_cents,
    float_payable_cents,
    implied_digits,
    parse_explicit_decimal,
    parse_implied_decimal,
    explicit_digits,
)
from posledger.functions.dates import parse_timestamp, require_timestamp, week_start, month_start
from posledger.functions.paths import date_in_name, parent_folder, bank_in_name

__all__ = [
    "WHITESPACE", "blank_to_null", "cut", "pad_text", "strip_ws",
    "cents_to_decimal", "exact_charge_cents", "exact_payable_cents", "float_charge_cents",
    "float_payable_cents", "implied_digits", "parse_explicit_decimal", "parse_implied_decimal",
    "explicit_digits", "parse_timestamp", "require_timestamp", "week_start", "month_start",
    "date_in_name", "parent_folder", "bank_in_name",
]
