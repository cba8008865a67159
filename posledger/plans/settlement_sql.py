"""Reference SQL (DuckDB dialect) for settlement and its operators, used to test them.

Statements run over the raw tables registered as views under their names. The
extract lines are rebuilt with ``rpad``/``lpad`` from the settled rows of
:data:`posledger.plans.feed_reports_sql.SETTLED_CTE`.
"""

from __future__ import annotations

from posledger.plans.feed_reports_sql import CURRENT_LINES_CTE, REJECT_REASON_SQL, SETTLED_CTE, _cents, _field, _strip, _TS


def _pad(col: str, width: int) -> str:
    return f"rpad(coalesce({col}, ''), {width}, ' ')"


def _nine(col: str) -> str:
    return f"lpad(CAST(CAST({col} * 100 AS BIGINT) AS VARCHAR), 9, '0')"


_LAKE_LINE = " || ' ' || ".join(
    [_pad("txn_date", 10), _pad("txn_time", 8), _pad("store_id", 6), _pad("terminal_id", 4), _pad("txn_id", 12),
     _pad("cust_id", 10), _pad("payment_mode", 10), _pad("partner_bank", 15), _nine("amount_paid"),
     _nine("bank_payable"), _nine("customer_payable"), _pad("currency_code", 3), _pad("txn_status", 10)])
_CUSTOMER_LINE = " || ' ' || ".join(
    [_pad("txn_id", 12), _pad("cust_id", 10), _nine("amount_paid"), _nine("customer_charge"),
     _nine("customer_payable")])
_BANK_LINE = " || ' ' || ".join(
    [_pad("txn_id", 12), _pad("store_id", 6), _nine("amount_paid"), _nine("bank_charge"), _nine("bank_payable")])
_ROUTED = "(payment_mode IS NULL OR payment_mode <> 'CASH') AND (partner_bank IS NULL OR partner_bank <> 'NA')"

SETTLEMENT_SQL = SETTLED_CTE + f"""
SELECT 'lake' AS kind, run_date, file_store AS store_id, line_no AS source_line, CAST(NULL AS VARCHAR) AS partner_bank,
  {_LAKE_LINE} AS line FROM tx
UNION ALL
SELECT 'customer', run_date, file_store, line_no, NULL, {_CUSTOMER_LINE} FROM tx
UNION ALL
SELECT 'bank', run_date, file_store, line_no, coalesce(partner_bank, ''), {_BANK_LINE} FROM tx WHERE {_ROUTED}"""

LAKE_EXTRACT_SQL = SETTLED_CTE + f"""
SELECT run_date, file_store AS store_id, line_no AS source_line, {_LAKE_LINE} AS line FROM tx"""

CUSTOMER_EXTRACT_SQL = SETTLED_CTE + f"""
SELECT run_date, file_store AS store_id, line_no AS source_line, {_CUSTOMER_LINE} AS line FROM tx"""

BANK_EXTRACT_SQL = SETTLED_CTE + f"""
SELECT coalesce(partner_bank, '') AS partner_bank, run_date, file_store AS store_id, line_no AS source_line,
  {_BANK_LINE} AS line FROM tx WHERE {_ROUTED}"""

_SCAN_COLS = ("file_path, line_no, txn_date, txn_time, store_id, terminal_id, txn_id, cust_id, payment_mode, "
              "partner_bank, amount_paid, amount_paid_2, currency_code, txn_status")

RUN_DATE_SCAN_SQL = SETTLED_CTE + f"""
SELECT DATE '2026-03-01' AS run_date, {_SCAN_COLS} FROM scanned WHERE file_path LIKE '%/POS_TXN_20260301.DAT'"""


def _money(cents: str) -> str:
    return f"CAST(CAST({cents} AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(9,2))"


BANK_CHARGES_SQL = SETTLED_CTE + f"""
SELECT file_path, line_no, amount_paid, {_money(_cents('amount_paid', '0.025', False))} AS bank_charge,
  {_money(_cents('amount_paid', '0.025', True))} AS bank_payable FROM scanned"""

CUSTOMER_CHARGES_SQL = SETTLED_CTE + f"""
SELECT file_path, line_no, amount_paid, {_money(_cents('amount_paid', '0.015', False))} AS customer_charge,
  {_money(_cents('amount_paid', '0.015', True))} AS customer_payable FROM scanned"""

BANK_ROUTED_SQL = SETTLED_CTE + """
SELECT file_path, line_no, payment_mode, partner_bank, amount_paid FROM scanned
WHERE payment_mode <> 'CASH' AND partner_bank <> 'NA'"""

CASH_FLAG_SQL = SETTLED_CTE + """
SELECT file_path, line_no, payment_mode, CASE WHEN payment_mode IN ('UPI', 'CARD') THEN 'N' ELSE 'Y' END AS is_cash
FROM parsed"""

KIOSK_FLAG_SQL = SETTLED_CTE + """
SELECT file_path, line_no, terminal_id, CASE WHEN terminal_id IN ('T01', 'T02') THEN 'N' ELSE 'Y' END AS is_self_kiosk
FROM parsed"""

BANK_PRESENT_SQL = SETTLED_CTE + """
SELECT file_path, line_no, partner_bank FROM parsed WHERE partner_bank IS NOT NULL"""

TXN_TIMESTAMP_SQL = f"""WITH {CURRENT_LINES_CTE}
SELECT file_path, line_no, {_strip(_field(0, 10))} AS txn_date, {_strip(_field(11, 19))} AS txn_time,
  {_TS} AS txn_timestamp, ({_TS}) IS NOT NULL AS ok
FROM current_lines WHERE length(record) = 120"""


def _exact(rate: str, payable: bool) -> str:
    inner = f"(amount_paid + amount_paid * {rate}) * 100" if payable else f"amount_paid * {rate} * 100"
    return f"CAST(CAST(round({inner}, 0) AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(9,2))"


def _compare(rate: str) -> str:
    return f"""SELECT file_path, line_no, CAST({rate} AS DECIMAL(4,3)) AS rate, amount_paid,
    {_money(_cents('amount_paid', rate, False))} AS float_charge, {_exact(rate, False)} AS exact_charge,
    {_money(_cents('amount_paid', rate, True))} AS float_payable, {_exact(rate, True)} AS exact_payable
  FROM scanned"""


ROUNDING_MODE_COMPARE_SQL = SETTLED_CTE + f"""
SELECT * FROM ({_compare('0.025')} UNION ALL {_compare('0.015')})
WHERE float_charge <> exact_charge OR float_payable <> exact_payable"""


def _explicit(col: str) -> str:
    return f"lpad(CAST({col} AS VARCHAR), 9, '0')"


POS_FEED_EXPORT_SQL = SETTLED_CTE + " SELECT file_path, line_no, " + " || ' ' || ".join(
    [_pad("txn_date", 10), _pad("txn_time", 8), _pad("store_id", 6), _pad("terminal_id", 4), _pad("txn_id", 12),
     _pad("cust_id", 10), _pad("payment_mode", 10), _pad("partner_bank", 15), _explicit("amount_paid"),
     _explicit("amount_paid_2"), _pad("currency_code", 3), _pad("txn_status", 10)]) + " || '   ' AS line FROM scanned"

_FIELDS = [("txn_date", 0, 10, 10), ("txn_time", 11, 19, 8), ("store_id", 20, 26, 6), ("terminal_id", 27, 31, 4),
           ("txn_id", 32, 44, 12), ("cust_id", 45, 55, 10), ("payment_mode", 56, 66, 10),
           ("partner_bank", 67, 82, 15), ("currency_code", 103, 106, 3), ("txn_status", 107, 117, 10)]


def _checked(name: str, start: int, end: int, width: int) -> str:
    if name in ("txn_date", "txn_time"):
        v = _strip(f"substr(record, {start + 1}, {end - start})")
    elif name == "store_id":
        v = _strip(f"CASE WHEN length(record) = 121 THEN substr(record, {start + 1}, {end - start + 1}) "
                   f"ELSE substr(record, {start + 1}, {end - start}) END")
    else:
        v = _strip(f"CASE WHEN length(record) = 121 THEN substr(record, {start + 2}, {end - start}) "
                   f"ELSE substr(record, {start + 1}, {end - start}) END")
    return (f"SELECT file_path, line_no, '{name}' AS field, CASE WHEN length({v}) > {width} THEN 'too_wide' END "
            f"AS problem FROM current_lines")


_AMOUNT = _strip("CASE WHEN length(record) = 121 THEN substr(record, 85, 9) ELSE substr(record, 84, 9) END")

EXPORT_FIELD_CHECK_SQL = f"""WITH {CURRENT_LINES_CTE}
SELECT * FROM (
  {" UNION ALL ".join(_checked(*f) for f in _FIELDS)}
  UNION ALL
  SELECT file_path, line_no, 'amount_paid', CASE WHEN {_AMOUNT} = '' THEN 'null'
    WHEN NOT regexp_full_match({_AMOUNT}, '-?[0-9]+(\\.[0-9]+)?') THEN 'not_numeric'
    WHEN CAST({_AMOUNT} AS DECIMAL(18,4)) < 0 THEN 'negative' END FROM current_lines
) WHERE problem IS NOT NULL"""


# Run controls: every current line counted once with its reject reason; the
# settled measures come from the settled rows of the same lines.
SETTLEMENT_CONTROLS_SQL = SETTLED_CTE + f""", checked AS (
  SELECT file_path, line_no,
    CAST(strptime(regexp_extract(file_path, 'POS_TXN_([0-9]{{8}})\\.DAT$', 1), '%Y%m%d') AS DATE) AS run_date,
    regexp_extract(file_path, '([^/]+)/[^/]+$', 1) AS store_id,
    {REJECT_REASON_SQL} AS reason
  FROM current_lines
)
SELECT c.run_date, c.store_id, count(*) AS lines,
  count(*) FILTER (WHERE c.reason IS NULL) AS settled_lines,
  count(*) FILTER (WHERE c.reason = 'length') AS rejected_length,
  count(*) FILTER (WHERE c.reason = 'timestamp') AS rejected_timestamp,
  count(*) FILTER (WHERE c.reason = 'amount') AS rejected_amount,
  count(*) FILTER (WHERE t.file_path IS NOT NULL AND {_ROUTED.replace("payment_mode", "t.payment_mode").replace("partner_bank", "t.partner_bank")}) AS routed_lines,
  CAST(coalesce(sum(t.amount_paid), 0) AS DECIMAL(19,2)) AS total_amount,
  CAST(coalesce(sum(t.bank_charge), 0) AS DECIMAL(19,2)) AS total_bank_charge,
  CAST(coalesce(sum(t.customer_charge), 0) AS DECIMAL(19,2)) AS total_customer_charge
FROM checked c LEFT JOIN tx t ON t.file_path = c.file_path AND t.line_no = c.line_no
GROUP BY c.run_date, c.store_id"""
