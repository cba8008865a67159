"""Builders of made-up feed and lake records for tests.

Every store, customer and amount here is invented for the tests.
"""

from __future__ import annotations

import datetime as dt

FEED_SCHEMA = "file_path STRING, delivery_id BIGINT, arrived_at TIMESTAMP_NTZ, line_no BIGINT, record STRING"
LINES_SCHEMA = "file_path STRING, line_no BIGINT, record STRING"


def feed_record(txn_date="2026-01-05", txn_time="10:00:00", store="STR001", terminal="T01", txn="TXN000001",
                cust="CUST10001", mode="CARD", bank="HDFC", amount="001000.00", amount2=None,
                currency="INR", status="SUCCESS") -> str:
    """A 120-character feed record; each value is padded to its field."""
    amount2 = amount if amount2 is None else amount2
    parts = [txn_date.ljust(10), txn_time.ljust(8), store.ljust(6), terminal.ljust(4), txn.ljust(12),
             cust.ljust(10), mode.ljust(10), bank.ljust(15), amount.rjust(9), amount2.rjust(9),
             currency.ljust(3), status.ljust(10)]
    return " ".join(parts) + "   "


def feed_path(store="STR001", day="20260105") -> str:
    return f"pos/{store}/POS_TXN_{day}.DAT"


def delivery(path: str, delivery_id: int, arrived: dt.datetime, records: list[str]) -> list[tuple]:
    return [(path, delivery_id, arrived, i + 1, r) for i, r in enumerate(records)]


def amount_text(cents: int) -> str:
    return f"{cents // 100:06d}.{cents % 100:02d}"
