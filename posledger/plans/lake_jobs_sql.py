"""Reference SQL (DuckDB dialect) for the lake, layout and gold queries, used to test them.

Statements run over the raw tables registered as views under their names. The
lake record offsets are those of the ``raw_pos_datalake`` layout.
"""

from __future__ import annotations

from posledger.plans.feed_reports_sql import _strip

# raw_pos_datalake fields: name, 0-based start, width.
_LAKE = [("txn_date", 0, 10), ("txn_time", 11, 8), ("store_id", 20, 6), ("terminal_id", 27, 4),
         ("txn_id", 32, 12), ("cust_id", 45, 10), ("payment_mode", 56, 10), ("partner_bank", 67, 15),
         ("amount_paid", 83, 9), ("bank_payable", 93, 9), ("customer_payable", 103, 9),
         ("currency_code", 113, 3), ("txn_status", 117, 10)]
_MONEY = ("amount_paid", "bank_payable", "customer_payable")


def _sub(start: int, width: int) -> str:
    return f"substr(record, {start + 1}, {width})"


_LAKE_TS = (f"CASE WHEN regexp_full_match({_strip(_sub(0, 10))}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"AND regexp_full_match({_strip(_sub(11, 8))}, '[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN try_strptime({_strip(_sub(0, 10))} || ' ' || {_strip(_sub(11, 8))}, '%Y-%m-%d %H:%M:%S') END")
_MONEY_OK = " AND ".join(f"regexp_full_match({_sub(s, w)}, '[0-9]{{9}}')" for n, s, w in _LAKE if n in _MONEY)
LAKE_REASON = (f"CASE WHEN coalesce(length(record), 0) <> 127 THEN 'length' WHEN NOT ({_MONEY_OK}) THEN 'amount' "
               f"WHEN ({_LAKE_TS}) IS NULL THEN 'timestamp' END")


def _bronze_col(name: str, start: int, width: int) -> str:
    if name in _MONEY:
        return (f"CAST(TRY_CAST({_sub(start, width)} AS BIGINT) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(9,2)) "
                f"AS {name}")
    return f"{_sub(start, width)} AS {name}"


_TEXT = [n for n, _, _ in _LAKE if n not in _MONEY]

BRONZE_CTE = f"""WITH lines AS (SELECT DISTINCT file_path, line_no, record FROM lake_lines),
bronze AS (
  SELECT file_path AS source_file,
    CAST(strptime(regexp_extract(file_path, 'RAW_POS_DATALAKE_([0-9]{{8}})\\.TXT$', 1), '%Y%m%d') AS DATE) AS run_date,
    line_no - 1 AS _row_id, {", ".join(_bronze_col(*f) for f in _LAKE)}
  FROM lines WHERE ({LAKE_REASON}) IS NULL),
silver AS (
  SELECT source_file, run_date, _row_id,
    {", ".join(f"nullif(trim({n}), '') AS {n}" if n in _TEXT else n for n, _, _ in _LAKE)},
    strptime(trim(txn_date) || ' ' || trim(txn_time), '%Y-%m-%d %H:%M:%S') AS txn_timestamp,
    CASE WHEN trim(payment_mode) IN ('UPI', 'CARD') THEN 'N' ELSE 'Y' END AS is_cash,
    CASE WHEN trim(terminal_id) IN ('T01', 'T02') THEN 'N' ELSE 'Y' END AS is_self_kiosk
  FROM bronze)
"""

_BRONZE_COLS = "source_file, run_date, _row_id, " + ", ".join(n for n, _, _ in _LAKE)

BRONZE_INGEST_SQL = BRONZE_CTE + f"SELECT {_BRONZE_COLS} FROM bronze"

LAKE_QUARANTINE_SQL = f"""SELECT file_path, line_no, {LAKE_REASON} AS reason, record
FROM (SELECT DISTINCT file_path, line_no, record FROM lake_lines) WHERE ({LAKE_REASON}) IS NOT NULL"""

ROW_ORDINAL_SQL = """SELECT file_path, line_no, row_number() OVER (PARTITION BY file_path ORDER BY line_no) - 1 AS _row_id
FROM (SELECT DISTINCT file_path, line_no FROM lake_lines)"""

SILVER_TRANSFORM_SQL = BRONZE_CTE + "SELECT * FROM silver"

TRIM_TEXT_SQL = BRONZE_CTE + """SELECT source_file, _row_id, terminal_id, txn_id, payment_mode, partner_bank,
  currency_code, txn_status FROM silver"""

DAILY_STORE_SALES_SQL = BRONZE_CTE + """SELECT CAST(txn_timestamp AS DATE) AS txn_date, store_id,
  count(txn_id) AS total_txns, CAST(sum(amount_paid) AS DECIMAL(19,2)) AS total_amount_paid,
  CAST(sum(bank_payable) AS DECIMAL(19,2)) AS total_bank_payable,
  CAST(sum(customer_payable) AS DECIMAL(19,2)) AS total_customer_payable
FROM silver GROUP BY 1, 2"""

PAYMENT_MODE_SUMMARY_SQL = BRONZE_CTE + """SELECT payment_mode, count(txn_id) AS total_txns,
  CAST(sum(amount_paid) AS DECIMAL(19,2)) AS total_amount FROM silver GROUP BY 1"""

CASH_SUMMARY_SQL = BRONZE_CTE + """SELECT is_cash, count(txn_id) AS total_txns,
  CAST(sum(amount_paid) AS DECIMAL(19,2)) AS total_amount FROM silver GROUP BY 1"""

KIOSK_SUMMARY_SQL = BRONZE_CTE + """SELECT is_self_kiosk, count(txn_id) AS total_txns,
  CAST(sum(amount_paid) AS DECIMAL(19,2)) AS total_amount FROM silver GROUP BY 1"""

BANK_SUMMARY_SQL = BRONZE_CTE + """SELECT partner_bank, count(txn_id) AS total_txns,
  CAST(sum(bank_payable) AS DECIMAL(19,2)) AS total_bank_payable FROM silver WHERE partner_bank IS NOT NULL
GROUP BY 1"""

_GOLD_ROWS = """SELECT 'daily_store_sales' AS summary, strftime(CAST(txn_timestamp AS DATE), '%Y-%m-%d') AS key1,
  store_id AS key2, count(txn_id) AS total_txns, CAST(sum(amount_paid) AS DECIMAL(19,2)) AS total_amount,
  CAST(sum(bank_payable) AS DECIMAL(19,2)) AS total_bank_payable,
  CAST(sum(customer_payable) AS DECIMAL(19,2)) AS total_customer_payable
FROM silver GROUP BY 2, 3
UNION ALL SELECT 'payment_mode_summary', payment_mode, NULL, count(txn_id), CAST(sum(amount_paid) AS DECIMAL(19,2)),
  NULL, NULL FROM silver GROUP BY 2
UNION ALL SELECT 'cash_summary', is_cash, NULL, count(txn_id), CAST(sum(amount_paid) AS DECIMAL(19,2)), NULL, NULL
FROM silver GROUP BY 2
UNION ALL SELECT 'kiosk_summary', is_self_kiosk, NULL, count(txn_id), CAST(sum(amount_paid) AS DECIMAL(19,2)),
  NULL, NULL FROM silver GROUP BY 2
UNION ALL SELECT 'bank_summary', partner_bank, NULL, count(txn_id), NULL, CAST(sum(bank_payable) AS DECIMAL(19,2)),
  NULL FROM silver WHERE partner_bank IS NOT NULL GROUP BY 2"""

GOLD_SUMMARIES_SQL = BRONZE_CTE + _GOLD_ROWS
GOLD_PUBLISH_SQL = GOLD_SUMMARIES_SQL

SUMMARY_ORDER_SQL = BRONZE_CTE + """SELECT row_number() OVER (ORDER BY txn_date ASC NULLS FIRST, store_id ASC NULLS FIRST)
  AS position, txn_date, store_id, total_txns FROM (
  SELECT CAST(txn_timestamp AS DATE) AS txn_date, store_id, count(txn_id) AS total_txns FROM silver GROUP BY 1, 2)
ORDER BY position"""

IMPLIED_DECIMAL_ENCODE_SQL = BRONZE_CTE + """, enc AS (
  SELECT source_file AS file_path, _row_id + 1 AS line_no, 'amount_paid' AS field, amount_paid AS value FROM bronze
  UNION ALL SELECT source_file, _row_id + 1, 'bank_payable', bank_payable FROM bronze
  UNION ALL SELECT source_file, _row_id + 1, 'customer_payable', customer_payable FROM bronze)
SELECT file_path, line_no, field, value, lpad(CAST(CAST(value * 100 AS BIGINT) AS VARCHAR), 9, '0') AS encoded FROM enc"""


def _payable(rate: str) -> str:
    a = "CAST(amount_paid AS DOUBLE)"
    return (f"CAST(CAST(round_even(({a} + {a} * CAST({rate} AS DOUBLE)) * 100.0, 0) AS DECIMAL(18,0)) "
            f"* CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(9,2))")


LAKE_SETTLEMENT_AUDIT_SQL = BRONZE_CTE + f""", a AS (
  SELECT source_file, _row_id, currency_code, txn_status, bank_payable AS stored_bank_payable,
    {_payable('0.025')} AS expected_bank_payable, customer_payable AS stored_customer_payable,
    {_payable('0.015')} AS expected_customer_payable FROM silver),
p AS (SELECT *, concat_ws(',',
    CASE WHEN stored_bank_payable IS DISTINCT FROM expected_bank_payable THEN 'bank_payable' END,
    CASE WHEN stored_customer_payable IS DISTINCT FROM expected_customer_payable THEN 'customer_payable' END,
    CASE WHEN currency_code IS DISTINCT FROM 'INR' THEN 'currency' END,
    CASE WHEN txn_status IS NULL OR txn_status NOT IN ('SUCCESS', 'FAILED') THEN 'status' END) AS problems FROM a)
SELECT source_file, _row_id, problems, stored_bank_payable, expected_bank_payable, stored_customer_payable,
  expected_customer_payable FROM p WHERE problems <> ''"""

_RECONCILIATION_CTE = BRONZE_CTE + """, lake AS (
  SELECT store_id, run_date, txn_id, partner_bank, amount_paid, bank_payable FROM silver
  WHERE (payment_mode IS NULL OR payment_mode <> 'CASH') AND (partner_bank IS NULL OR partner_bank <> 'NA')),
bank AS (
  SELECT nullif(trim(substr(record, 14, 6)), '') AS store_id,
    CAST(strptime(regexp_extract(file_path, '([0-9]{8})\\.DAT$', 1), '%Y%m%d') AS DATE) AS run_date,
    nullif(trim(substr(record, 1, 12)), '') AS txn_id,
    regexp_extract(file_path, 'BANK_(.*)_[0-9]{8}\\.DAT$', 1) AS partner_bank,
    CAST(CAST(substr(record, 21, 9) AS BIGINT) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(9,2)) AS amount_paid,
    CAST(CAST(substr(record, 31, 9) AS BIGINT) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(9,2)) AS bank_charge,
    CAST(CAST(substr(record, 41, 9) AS BIGINT) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(9,2)) AS bank_payable
  FROM (SELECT DISTINCT file_path, line_no, record FROM bank_lines)
  WHERE length(record) = 49 AND regexp_full_match(substr(record, 21, 9), '[0-9]{9}')
    AND regexp_full_match(substr(record, 31, 9), '[0-9]{9}') AND regexp_full_match(substr(record, 41, 9), '[0-9]{9}')),
j AS (
  SELECT coalesce(l.store_id, b.store_id) AS store_id, coalesce(l.run_date, b.run_date) AS run_date,
    coalesce(l.txn_id, b.txn_id) AS txn_id, l.txn_id IS NOT NULL AS on_lake, b.txn_id IS NOT NULL AS on_bank,
    l.partner_bank AS lake_bank, b.partner_bank AS bank_bank, l.amount_paid AS lake_amount, b.amount_paid AS bank_amount,
    l.bank_payable AS lake_bank_payable, b.bank_payable AS bank_bank_payable, b.bank_charge
  FROM lake l FULL OUTER JOIN bank b ON l.store_id = b.store_id AND l.run_date = b.run_date AND l.txn_id = b.txn_id)
"""

BANK_RECONCILIATION_SQL = _RECONCILIATION_CTE + """SELECT store_id, run_date, txn_id, CASE WHEN NOT on_bank THEN 'missing_at_bank' WHEN NOT on_lake THEN 'unknown_to_lake'
    WHEN lake_bank IS DISTINCT FROM bank_bank OR lake_amount <> bank_amount OR lake_bank_payable <> bank_bank_payable
      THEN 'bank_differs'
    ELSE 'charge_differs' END AS status,
  lake_bank, bank_bank, lake_amount, bank_amount, lake_bank_payable, bank_bank_payable, bank_charge
FROM j WHERE NOT on_bank OR NOT on_lake OR lake_bank IS DISTINCT FROM bank_bank OR lake_amount <> bank_amount
  OR lake_bank_payable <> bank_bank_payable
  OR bank_charge <> CAST(CAST(round_even(CAST(bank_amount AS DOUBLE) * 0.025 * 100.0, 0) AS DECIMAL(18,0))
                         * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(9,2))"""

_CB_LINES = """WITH s AS (SELECT layout_name, string_split(replace(copybook, chr(13), ''), chr(10)) AS ls FROM copybooks),
l AS (SELECT layout_name, i, ls[i] AS line FROM s, range(1, len(ls) + 1) r(i)),
f AS (SELECT layout_name, i, regexp_extract(line, '^\\s*[0-9]{2}\\s+([A-Za-z0-9][A-Za-z0-9_-]*)', 1) AS name,
        regexp_extract(line, '\\sPIC\\s+([^\\s.]+)\\.?\\s*$', 1) AS pic
      FROM l WHERE substr(line, 7, 1) <> '*' AND trim(line) <> ''
        AND regexp_extract(line, '^\\s*([0-9]{2})\\s', 1) NOT IN ('', '01')),
w AS (SELECT *, CASE WHEN regexp_full_match(pic, 'X\\([0-9]+\\)') THEN 'text'
                     WHEN regexp_full_match(pic, '9\\([0-9]+\\)V99') THEN 'implied' END AS kind,
             CASE WHEN regexp_full_match(pic, 'X\\([0-9]+\\)') THEN CAST(regexp_extract(pic, '\\(([0-9]+)\\)', 1) AS BIGINT)
                  WHEN regexp_full_match(pic, '9\\([0-9]+\\)V99') THEN CAST(regexp_extract(pic, '\\(([0-9]+)\\)', 1) AS BIGINT) + 2
             END AS width FROM f)
"""

COPYBOOK_FIELDS_SQL = _CB_LINES + """SELECT layout_name, row_number() OVER (PARTITION BY layout_name ORDER BY i) AS seq,
  name, coalesce(sum(width) OVER (PARTITION BY layout_name ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
    AS "offset", width, kind, sum(width) OVER (PARTITION BY layout_name) AS record_width
FROM w"""

NORMALIZE_NAMES_SQL = _CB_LINES + """SELECT layout_name, row_number() OVER (PARTITION BY layout_name ORDER BY i) AS position,
  replace(lower(name), '-', '_') AS column_name FROM w WHERE upper(name) <> 'FILLER'"""

LAYOUT_SCAN_SQL = """SELECT file_path, line_no, substr(record, 1, 12) AS txn_id, substr(record, 14, 6) AS store_id,
  CAST(CAST(substr(record, 21, 9) AS BIGINT) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(9,2)) AS amount_paid,
  CAST(CAST(substr(record, 31, 9) AS BIGINT) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(9,2)) AS bank_charge,
  CAST(CAST(substr(record, 41, 9) AS BIGINT) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(9,2)) AS bank_payable
FROM (SELECT DISTINCT file_path, line_no, record FROM bank_lines)
WHERE length(record) = 49 AND regexp_full_match(substr(record, 21, 9), '[0-9]{9}')
  AND regexp_full_match(substr(record, 31, 9), '[0-9]{9}') AND regexp_full_match(substr(record, 41, 9), '[0-9]{9}')"""

CSV_SCAN_DECLARED_SQL = BRONZE_CTE + """SELECT _row_id, txn_date, CAST(NULL AS VARCHAR) AS filler, txn_time, store_id,
  terminal_id, txn_id, cust_id, payment_mode, partner_bank, amount_paid, bank_payable, customer_payable,
  currency_code, txn_status FROM bronze"""

SILVER_CSV_SINK_SQL = BRONZE_CTE + """SELECT source_file, _row_id, txn_timestamp, amount_paid, is_cash, is_self_kiosk,
  txn_status FROM silver"""


def _csv_cell(expr: str) -> str:
    """A value as Spark's CSV writer prints it: empty text as a quoted empty cell,
    text holding a comma or quote quoted (quotes escaped with a backslash)."""
    return (f"CASE WHEN {expr} = '' THEN '\"\"' "
            f"WHEN {expr} LIKE '%,%' OR {expr} LIKE '%\"%' THEN '\"' || replace({expr}, '\"', '\\\\\"') || '\"' "
            f"ELSE CAST({expr} AS VARCHAR) END")


# Bronze as headed CSV per run date: data records in (_row_id, source_file)
# order, numbered from 1 within the day, padding kept.
BRONZE_CSV_SINK_SQL = BRONZE_CTE + f"""SELECT run_date,
  row_number() OVER (PARTITION BY run_date ORDER BY _row_id, source_file) AS record_no,
  CAST(_row_id AS VARCHAR) || ',' || {" || ',' || ".join(
      f"CAST({n} AS VARCHAR)" if n in _MONEY else _csv_cell(n) for n, _, _ in _LAKE)} AS csv_record
FROM bronze"""


_EXPECTED_CHARGE = ("CAST(CAST(round_even(CAST(bank_amount AS DOUBLE) * 0.025 * 100.0, 0) AS DECIMAL(18,0)) "
                    "* CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(9,2))")

# Per bank, month and status, matched keys included.
RECONCILIATION_SUMMARY_SQL = _RECONCILIATION_CTE + f""", s AS (
  SELECT coalesce(bank_bank, lake_bank) AS partner_bank, CAST(date_trunc('month', run_date) AS DATE) AS month,
    CASE WHEN NOT on_bank THEN 'missing_at_bank' WHEN NOT on_lake THEN 'unknown_to_lake'
      WHEN lake_bank IS DISTINCT FROM bank_bank OR lake_amount IS DISTINCT FROM bank_amount
        OR lake_bank_payable IS DISTINCT FROM bank_bank_payable THEN 'bank_differs'
      WHEN bank_charge IS DISTINCT FROM {_EXPECTED_CHARGE} THEN 'charge_differs'
      ELSE 'matched' END AS status,
    lake_amount, bank_amount
  FROM j)
SELECT partner_bank, month, status, count(*) AS txns,
  CAST(coalesce(sum(lake_amount), 0) AS DECIMAL(19,2)) AS lake_amount,
  CAST(coalesce(sum(bank_amount), 0) AS DECIMAL(19,2)) AS bank_amount
FROM s GROUP BY ALL"""
