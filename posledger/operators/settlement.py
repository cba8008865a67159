"""Settlement charges and bank routing.

The bank charges 2.5 % on each transaction and the customer pays 1.5 %; the two
never compound. Every row is charged: cash, FAILED and unrouted rows too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from posledger.functions.money import (
    cents_to_decimal,
    exact_charge_cents,
    exact_payable_cents,
    float_charge_cents,
    float_payable_cents,
)

BANK_RATE = 0.025
CUSTOMER_RATE = 0.015
ROUNDING_MODES = ("float", "exact")


def charge_columns(amount: Column, rate: float, rounding: str = "float") -> tuple[Column, Column]:
    """(charge, payable) as ``DECIMAL(9,2)`` for an amount column.

    'float' is the settlement rounding: products in binary doubles, each rounded half
    to even, the charge not rounded before the sum. 'exact' uses decimals and
    rounds half away from zero, so amount plus charge always equals payable.
    """
    if rounding == "float":
        return (cents_to_decimal(float_charge_cents(amount, rate)),
                cents_to_decimal(float_payable_cents(amount, rate)))
    if rounding == "exact":
        return (cents_to_decimal(exact_charge_cents(amount, rate)),
                cents_to_decimal(exact_payable_cents(amount, rate)))
    raise ValueError(f"rounding must be one of {ROUNDING_MODES}, not {rounding!r}")


def with_bank_charges(df: DataFrame, rate: float = BANK_RATE, rounding: str = "float",
                      amount: str = "amount_paid") -> DataFrame:
    """Add ``bank_charge`` and ``bank_payable``."""
    charge, payable = charge_columns(F.col(amount), rate, rounding)
    return df.withColumns({"bank_charge": charge, "bank_payable": payable})


def with_customer_charges(df: DataFrame, rate: float = CUSTOMER_RATE, rounding: str = "float",
                          amount: str = "amount_paid") -> DataFrame:
    """Add ``customer_charge`` and ``customer_payable``, independent of the bank charge."""
    charge, payable = charge_columns(F.col(amount), rate, rounding)
    return df.withColumns({"customer_charge": charge, "customer_payable": payable})


def settle(df: DataFrame, rounding: str = "float") -> DataFrame:
    """Both charges at the standard rates."""
    return with_customer_charges(with_bank_charges(df, rounding=rounding), rounding=rounding)


def routed_condition(mode: Column, bank: Column) -> Column:
    """Routed to a partner bank: mode not exactly 'CASH' and bank not exactly 'NA'.

    Case-sensitive; blank or NULL modes and banks pass.
    """
    return ~mode.eqNullSafe("CASH") & ~bank.eqNullSafe("NA")


def bank_routed(df: DataFrame) -> DataFrame:
    """Keep the transactions a partner bank settles."""
    return df.where(routed_condition(F.col("payment_mode"), F.col("partner_bank")))
