"""Money expressions: explicit and implied decimals, and the two rounding modes.

Amounts are ``DECIMAL(9,2)``. Settlement charges follow the settlement system's
arithmetic: with ``a`` the amount as a binary double, the charge in cents is
``a * rate * 100`` and the payable in cents is ``(a + a * rate) * 100``, each
rounded half to even on the double (``rint``). ``round(x, 2)`` on decimals would
give different cents for many amounts, so that is offered only as the 'exact'
mode.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_double(amount: Column) -> Column:
    return amount.cast("double")


def float_charge_cents(amount: Column, rate: float) -> Column:
    """Charge in cents: half-even rounding of ``a * rate * 100`` in doubles."""
    a = _as_double(amount)
    return F.rint(a * F.lit(float(rate)) * F.lit(100.0)).cast("long")


def float_payable_cents(amount: Column, rate: float) -> Column:
    """Payable in cents: half-even rounding of ``(a + a * rate) * 100`` in doubles."""
    a = _as_double(amount)
    return F.rint((a + a * F.lit(float(rate))) * F.lit(100.0)).cast("long")


def _rate_literal(rate: float | str | Decimal) -> Column:
    return F.lit(Decimal(str(rate)))


def exact_charge_cents(amount: Column, rate: float | str | Decimal) -> Column:
    """Charge in cents from exact decimals, rounded half away from zero."""
    return F.round(amount * _rate_literal(rate) * F.lit(100), 0).cast("long")


def exact_payable_cents(amount: Column, rate: float | str | Decimal) -> Column:
    """Payable in cents from exact decimals, rounded half away from zero."""
    return F.round((amount + amount * _rate_literal(rate)) * F.lit(100), 0).cast("long")


def cents_to_decimal(cents: Column) -> Column:
    """Whole cents as an exact ``DECIMAL(9,2)``."""
    return (cents.cast("decimal(18,0)") / F.lit(100)).cast("decimal(9,2)")


def parse_implied_decimal(text: Column, digits: int = 9) -> Column:
    """``digits`` digits with two implied decimals (``000198885`` is 1988.85); else NULL."""
    return F.when(
        text.rlike(f"^[0-9]{{{digits}}}$"),
        (text.cast(f"decimal({digits},0)") / F.lit(100)).cast("decimal(9,2)"),
    )


def parse_explicit_decimal(text: Column) -> Column:
    """Six digits, a point and two digits (``001988.85``); anything else is NULL."""
    return F.when(text.rlike(r"^[0-9]{6}\.[0-9]{2}$"), text.cast("decimal(9,2)"))


def implied_digits(value: Column, field: str | Column, width: int = 9) -> Column:
    """A ``DECIMAL`` as zero-padded cents without point or sign, for fixed-width output.

    NULL, negative and too-wide values stop the job with an error naming the field,
    which a column can name row by row.
    """
    name = F.lit(field) if isinstance(field, str) else field
    cents = (value * F.lit(100)).cast("decimal(20,0)").cast("string")
    return (
        F.when(value.isNull(), F.raise_error(F.concat(F.lit("NULL money in field "), name)))
        .when(value < 0, F.raise_error(F.concat(F.lit("negative money in field "), name, F.lit(": "), value.cast("string"))))
        .when(F.length(cents) > width,
              F.raise_error(F.concat(F.lit("money too wide for field "), name, F.lit(f" ({width}): "), value.cast("string"))))
        .otherwise(F.lpad(cents, width, "0"))
    )


def explicit_digits(value: Column, field: str) -> Column:
    """A ``DECIMAL(9,2)`` as six digits, a point and two digits (``001988.85``).

    NULL, negative and too-wide values stop the job with an error naming the field.
    """
    text = value.cast("decimal(9,2)").cast("string")
    return (
        F.when(value.isNull(), F.raise_error(F.lit(f"NULL money in field {field}")))
        .when(value < 0, F.raise_error(F.concat(F.lit(f"negative money in field {field}: "), value.cast("string"))))
        .when(value >= F.lit(Decimal("1000000")),
              F.raise_error(F.concat(F.lit(f"money too wide for field {field} (9): "), value.cast("string"))))
        .otherwise(F.lpad(text, 9, "0"))
    )
