"""Reference SQL (DuckDB dialect) for the feed reports, used to test them.

Each constant is a complete statement over the raw tables registered as views
under their own names (``pos_feed_lines`` ...). They restate each report's
definition independently of the Spark code: latest delivery by window, checks
by regular expression, the settlement rounding by ``round_even`` on doubles.
"""

from __future__ import annotations

from posledger.functions.text import WHITESPACE

_WS = WHITESPACE.replace("'", "''")


def _strip(expr: str) -> str:
    return f"trim({expr}, '{_WS}')"


def _field(start: int, end: int) -> str:
    return f"substr(record, {start + 1}, {end - start})"


_TS = (f"CASE WHEN regexp_full_match({_strip(_field(0, 10))}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
       f"AND regexp_full_match({_strip(_field(11, 19))}, '[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
       f"THEN try_strptime({_strip(_field(0, 10))} || ' ' || {_strip(_field(11, 19))}, '%Y-%m-%d %H:%M:%S') END")

_AMOUNTS_OK = (f"regexp_full_match({_field(83, 92)}, '[0-9]{{6}}\\.[0-9]{{2}}') "
               f"AND regexp_full_match({_field(93, 102)}, '[0-9]{{6}}\\.[0-9]{{2}}')")

REJECT_REASON_SQL = (f"CASE WHEN coalesce(length(record), 0) <> 120 THEN 'length' "
                     f"WHEN ({_TS}) IS NULL THEN 'timestamp' "
                     f"WHEN NOT ({_AMOUNTS_OK}) THEN 'amount' END")


def _cents(amount: str, rate: str, payable: bool) -> str:
    a = f"CAST({amount} AS DOUBLE)"
    inner = f"({a} + {a} * CAST({rate} AS DOUBLE)) * 100.0" if payable else f"{a} * CAST({rate} AS DOUBLE) * 100.0"
    return f"CAST(round_even({inner}, 0) AS BIGINT)"


def _money(cents: str) -> str:
    return f"CAST(CAST({cents} AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(9,2))"


def _text(name: str, start: int, end: int, null_blank: bool) -> str:
    value = _strip(_field(start, end))
    return f"nullif({value}, '') AS {name}" if null_blank else f"{value} AS {name}"


_TEXT_FIELDS = [("txn_date", 0, 10), ("txn_time", 11, 19), ("store_id", 20, 26), ("terminal_id", 27, 31),
                ("txn_id", 32, 44), ("cust_id", 45, 55), ("payment_mode", 56, 66), ("partner_bank", 67, 82),
                ("currency_code", 103, 106), ("txn_status", 107, 117)]


def _parsed(null_blank: bool) -> str:
    texts = ",\n    ".join(_text(n, s, e, null_blank) for n, s, e in _TEXT_FIELDS)
    return f"""SELECT file_path, delivery_id, line_no, record,
    {texts},
    TRY_CAST({_field(83, 92)} AS DECIMAL(9,2)) AS amount_paid,
    TRY_CAST({_field(93, 102)} AS DECIMAL(9,2)) AS amount_paid_2,
    CAST(strptime(regexp_extract(file_path, 'POS_TXN_([0-9]{{8}})\\.DAT$', 1), '%Y%m%d') AS DATE) AS run_date,
    regexp_extract(file_path, '([^/]+)/[^/]+$', 1) AS file_store,
    {_TS} AS txn_timestamp
  FROM current_lines WHERE ({REJECT_REASON_SQL}) IS NULL"""


CURRENT_LINES_CTE = """current_lines AS (
  SELECT DISTINCT l.file_path, l.delivery_id, l.line_no, l.record
  FROM pos_feed_lines l
  JOIN (SELECT delivery_id FROM (SELECT DISTINCT file_path, delivery_id, arrived_at FROM pos_feed_lines)
        QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY arrived_at DESC, delivery_id DESC) = 1) d
  USING (delivery_id)
)"""

SETTLED_CTE = f"""WITH {CURRENT_LINES_CTE},
scanned AS (
  {_parsed(False)}
),
parsed AS (
  {_parsed(True)}
),
tx AS (
  SELECT *,
    {_money(_cents('amount_paid', '0.025', False))} AS bank_charge,
    {_money(_cents('amount_paid', '0.025', True))} AS bank_payable,
    {_money(_cents('amount_paid', '0.015', False))} AS customer_charge,
    {_money(_cents('amount_paid', '0.015', True))} AS customer_payable
  FROM parsed
)
"""

POS_FEED_SCAN_SQL = SETTLED_CTE + """
SELECT file_path, line_no, txn_date, txn_time, store_id, terminal_id, txn_id, cust_id, payment_mode,
       partner_bank, amount_paid, amount_paid_2, currency_code, txn_status
FROM scanned"""

FEED_QUARANTINE_SQL = f"""WITH {CURRENT_LINES_CTE}
SELECT file_path, line_no,
  CAST(strptime(regexp_extract(file_path, 'POS_TXN_([0-9]{{8}})\\.DAT$', 1), '%Y%m%d') AS DATE) AS run_date,
  regexp_extract(file_path, '([^/]+)/[^/]+$', 1) AS store_id,
  {REJECT_REASON_SQL} AS reason, record
FROM current_lines WHERE ({REJECT_REASON_SQL}) IS NOT NULL"""

CUSTOMER_SPEND_SQL = SETTLED_CTE + """
SELECT cust_id, count(*) AS txns, count(DISTINCT store_id) AS stores,
  CAST(sum(amount_paid) AS DECIMAL(19,2)) AS total_amount,
  CAST(sum(customer_charge) AS DECIMAL(19,2)) AS total_customer_charge,
  CAST(sum(customer_payable) AS DECIMAL(19,2)) AS total_customer_payable,
  min(txn_timestamp) AS first_seen, max(txn_timestamp) AS last_seen
FROM tx GROUP BY cust_id"""

TOP_CUSTOMERS_SQL = SETTLED_CTE + """
SELECT store_id, CAST(rank AS INTEGER) AS rank, cust_id, total_amount, txns FROM (
  SELECT store_id, cust_id, CAST(sum(amount_paid) AS DECIMAL(19,2)) AS total_amount, count(*) AS txns,
    row_number() OVER (PARTITION BY store_id ORDER BY sum(amount_paid) DESC, cust_id ASC) AS rank
  FROM tx WHERE cust_id IS NOT NULL AND cust_id <> 'CUST10000'
  GROUP BY store_id, cust_id) WHERE rank <= 10"""

HOURLY_STORE_SALES_SQL = SETTLED_CTE + """
SELECT store_id, CAST(txn_timestamp AS DATE) AS txn_date, CAST(hour(txn_timestamp) AS INTEGER) AS hour,
  count(*) AS txns, CAST(sum(amount_paid) AS DECIMAL(19,2)) AS total_amount,
  count(*) FILTER (WHERE terminal_id IS NULL OR terminal_id NOT IN ('T01', 'T02')) AS kiosk_txns
FROM tx GROUP BY 1, 2, 3"""

TERMINAL_SUMMARY_SQL = SETTLED_CTE + """
SELECT store_id, terminal_id,
  CASE WHEN terminal_id IN ('T01', 'T02') THEN 'N' ELSE 'Y' END AS is_self_kiosk,
  count(*) AS txns, CAST(sum(amount_paid) AS DECIMAL(19,2)) AS total_amount,
  count(*) FILTER (WHERE payment_mode IS NULL OR payment_mode NOT IN ('UPI', 'CARD')) AS cash_txns
FROM tx GROUP BY store_id, terminal_id"""

MODE_BANK_ROLLUP_SQL = SETTLED_CTE + """
SELECT CAST(3 - (grouping(store_id) + grouping(payment_mode) + grouping(partner_bank)) AS INTEGER) AS level,
  store_id, payment_mode, partner_bank, count(*) AS txns, CAST(sum(amount_paid) AS DECIMAL(19,2)) AS total_amount
FROM tx GROUP BY ROLLUP (store_id, payment_mode, partner_bank)"""

_DAILY = """daily AS (
  SELECT store_id, CAST(txn_timestamp AS DATE) AS txn_date, CAST(sum(amount_paid) AS DECIMAL(19,2)) AS daily_amount
  FROM tx GROUP BY 1, 2)"""

STORE_RUNNING_TOTALS_SQL = SETTLED_CTE + f""", {_DAILY}
SELECT a.store_id, a.txn_date, a.daily_amount,
  CAST((SELECT sum(b.daily_amount) FROM daily b WHERE b.store_id IS NOT DISTINCT FROM a.store_id
        AND b.txn_date <= a.txn_date) AS DECIMAL(19,2)) AS running_total,
  CAST((SELECT sum(b.daily_amount) FROM daily b WHERE b.store_id IS NOT DISTINCT FROM a.store_id
        AND b.txn_date BETWEEN a.txn_date - 6 AND a.txn_date) AS DECIMAL(19,2)) AS moving_7d
FROM daily a"""

STORE_DAY_OVER_DAY_SQL = SETTLED_CTE + f""", {_DAILY}
SELECT a.store_id, a.txn_date, a.daily_amount, p.daily_amount AS prior_amount,
  CAST(a.daily_amount - p.daily_amount AS DECIMAL(19,2)) AS change,
  CASE WHEN p.daily_amount <> 0 THEN CAST(a.daily_amount AS DOUBLE) / CAST(p.daily_amount AS DOUBLE) END AS ratio
FROM daily a LEFT JOIN daily p ON p.store_id IS NOT DISTINCT FROM a.store_id AND p.txn_date = a.txn_date - 7"""

STORE_PAYMENT_MIX_SQL = SETTLED_CTE + """
SELECT store_id, month, payment_mode, total_amount,
  CAST(total_amount AS DOUBLE) / CAST(sum(total_amount) OVER (PARTITION BY store_id, month) AS DOUBLE) AS share
FROM (SELECT store_id, CAST(date_trunc('month', CAST(txn_timestamp AS DATE)) AS DATE) AS month, payment_mode,
        CAST(sum(amount_paid) AS DECIMAL(19,2)) AS total_amount FROM tx GROUP BY 1, 2, 3)"""

KIOSK_WEEKLY_SHARE_SQL = SETTLED_CTE + """
SELECT store_id, week, txns, kiosk_txns, CAST(kiosk_txns AS DOUBLE) / txns AS kiosk_share
FROM (SELECT store_id, CAST(date_trunc('week', CAST(txn_timestamp AS DATE)) AS DATE) AS week, count(*) AS txns,
        count(*) FILTER (WHERE terminal_id IS NULL OR terminal_id NOT IN ('T01', 'T02')) AS kiosk_txns
      FROM tx GROUP BY 1, 2)"""

CUSTOMER_COHORTS_SQL = SETTLED_CTE + """, cw AS (
  SELECT DISTINCT cust_id, CAST(date_trunc('week', CAST(txn_timestamp AS DATE)) AS DATE) AS week
  FROM tx WHERE cust_id IS NOT NULL AND cust_id <> 'CUST10000'),
first AS (SELECT cust_id, min(week) AS cohort_week FROM cw GROUP BY cust_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM first GROUP BY 1)
SELECT f.cohort_week, CAST((cw.week - f.cohort_week) / 7 AS INTEGER) AS weeks_since,
  count(*) AS active_customers, any_value(s.cohort_size) AS cohort_size
FROM cw JOIN first f USING (cust_id) JOIN sizes s USING (cohort_week)
GROUP BY 1, 2"""

DUPLICATE_TXNS_SQL = SETTLED_CTE + """
SELECT store_id, run_date, txn_id, count(*) AS occurrences, count(DISTINCT amount_paid) AS distinct_amounts
FROM tx WHERE txn_id IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) >= 2"""

LATE_TXNS_SQL = SETTLED_CTE + """
SELECT store_id, run_date, CAST(txn_date AS DATE) AS txn_date, count(*) AS txns,
  CAST(sum(amount_paid) AS DECIMAL(19,2)) AS total_amount,
  CAST(run_date - CAST(txn_date AS DATE) AS INTEGER) AS days_late
FROM tx WHERE CAST(txn_date AS DATE) <> run_date GROUP BY 1, 2, 3"""

BILLED_PAID_MISMATCH_SQL = SETTLED_CTE + """
SELECT file_path, line_no, txn_id, amount_paid, amount_paid_2,
  CAST(amount_paid_2 - amount_paid AS DECIMAL(9,2)) AS difference
FROM tx WHERE amount_paid <> amount_paid_2"""

MODE_BANK_CONFLICTS_SQL = SETTLED_CTE + """
SELECT store_id, run_date, conflict, count(*) AS txns, CAST(sum(amount_paid) AS DECIMAL(19,2)) AS total_amount
FROM (SELECT *, CASE
    WHEN payment_mode = 'CASH' AND partner_bank IS NOT NULL AND partner_bank <> 'NA' THEN 'cash_with_bank'
    WHEN payment_mode IN ('CARD', 'UPI') AND partner_bank = 'NA' THEN 'noncash_without_bank'
    WHEN partner_bank IS NULL THEN 'blank_bank'
    WHEN payment_mode IS NULL OR payment_mode NOT IN ('CASH', 'CARD', 'UPI') THEN 'unknown_mode' END AS conflict
  FROM tx) WHERE conflict IS NOT NULL GROUP BY 1, 2, 3"""

DAILY_DISTINCT_CUSTOMERS_SQL = SETTLED_CTE + """
SELECT store_id, CAST(txn_timestamp AS DATE) AS txn_date,
  count(DISTINCT cust_id) FILTER (WHERE cust_id <> 'CUST10000') AS customers,
  count(*) FILTER (WHERE cust_id = 'CUST10000') AS walk_in_txns, count(*) AS txns
FROM tx GROUP BY 1, 2"""

STATUS_SUMMARY_SQL = SETTLED_CTE + """
SELECT store_id, run_date, txn_status, count(*) AS txns, CAST(sum(amount_paid) AS DECIMAL(19,2)) AS total_amount,
  CAST(sum(bank_charge) AS DECIMAL(19,2)) AS total_bank_charge
FROM tx GROUP BY 1, 2, 3"""

_ROUTED = "(payment_mode IS NULL OR payment_mode <> 'CASH') AND (partner_bank IS NULL OR partner_bank <> 'NA')"

FAILED_CHARGE_EXPOSURE_SQL = SETTLED_CTE + f"""
SELECT store_id, partner_bank, CAST(date_trunc('month', run_date) AS DATE) AS month, count(*) AS txns,
  CAST(sum(amount_paid) AS DECIMAL(19,2)) AS total_amount,
  CAST(sum(bank_charge) AS DECIMAL(19,2)) AS total_bank_charge,
  CAST(sum(customer_charge) AS DECIMAL(19,2)) AS total_customer_charge,
  count(*) FILTER (WHERE {_ROUTED}) AS routed_txns
FROM tx WHERE txn_status = 'FAILED' GROUP BY 1, 2, 3"""

MONTHLY_BANK_CHARGES_SQL = SETTLED_CTE + f"""
SELECT partner_bank, CAST(date_trunc('month', run_date) AS DATE) AS month, count(*) AS txns,
  CAST(sum(amount_paid) AS DECIMAL(19,2)) AS total_amount, CAST(sum(bank_charge) AS DECIMAL(19,2)) AS total_bank_charge
FROM tx WHERE {_ROUTED} GROUP BY 1, 2"""

BANK_FILE_TOTALS_SQL = SETTLED_CTE + f"""
SELECT partner_bank, store_id, run_date, count(*) AS txns,
  CAST(sum(amount_paid) AS DECIMAL(19,2)) AS total_amount, CAST(sum(bank_charge) AS DECIMAL(19,2)) AS total_bank_charge,
  CAST(sum(bank_payable) AS DECIMAL(19,2)) AS total_bank_payable
FROM tx WHERE {_ROUTED} GROUP BY 1, 2, 3"""

FILE_CONTROL_TOTALS_SQL = f"""WITH lines AS (SELECT DISTINCT delivery_id, file_path, arrived_at, line_no, record FROM pos_feed_lines),
latest AS (SELECT delivery_id FROM (SELECT DISTINCT file_path, delivery_id, arrived_at FROM pos_feed_lines)
           QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY arrived_at DESC, delivery_id DESC) = 1),
checked AS (SELECT *, {REJECT_REASON_SQL} AS reason FROM lines)
SELECT delivery_id, file_path, arrived_at, count(*) AS lines,
  count(*) FILTER (WHERE record = '') AS blank_lines,
  count(*) FILTER (WHERE reason IS NOT NULL) AS invalid_lines,
  count(*) FILTER (WHERE reason IS NULL) AS valid_lines,
  CAST(coalesce(sum(CASE WHEN reason IS NULL THEN TRY_CAST({_field(83, 92)} AS DECIMAL(9,2)) END), 0) AS DECIMAL(19,2)) AS total_amount,
  count(*) FILTER (WHERE reason IS NULL AND {_strip(_field(107, 117))} = 'FAILED') AS failed_lines,
  delivery_id IN (SELECT delivery_id FROM latest) AS is_latest
FROM checked GROUP BY delivery_id, file_path, arrived_at"""

REDELIVERY_CHANGES_SQL = """WITH d AS (
  SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY arrived_at DESC, delivery_id DESC) AS r,
         count(*) OVER (PARTITION BY file_path) AS n
  FROM (SELECT DISTINCT file_path, delivery_id, arrived_at FROM pos_feed_lines)),
pairs AS (SELECT file_path, max(delivery_id) FILTER (WHERE r = 1) AS new_id, max(delivery_id) FILTER (WHERE r = 2) AS old_id
          FROM d WHERE n >= 2 GROUP BY file_path),
lines AS (SELECT DISTINCT delivery_id, line_no, record FROM pos_feed_lines),
newl AS (SELECT p.file_path, l.line_no, l.record FROM pairs p JOIN lines l ON l.delivery_id = p.new_id),
oldl AS (SELECT p.file_path, l.line_no, l.record FROM pairs p JOIN lines l ON l.delivery_id = p.old_id)
SELECT coalesce(n.file_path, o.file_path) AS file_path, coalesce(n.line_no, o.line_no) AS line_no,
  CASE WHEN o.record IS NULL THEN 'added' WHEN n.record IS NULL THEN 'removed' ELSE 'changed' END AS change,
  p.old_id AS old_delivery_id, p.new_id AS new_delivery_id, o.record AS old_record, n.record AS new_record
FROM newl n FULL OUTER JOIN oldl o ON n.file_path = o.file_path AND n.line_no = o.line_no
JOIN pairs p ON p.file_path = coalesce(n.file_path, o.file_path)
WHERE o.record IS NULL OR n.record IS NULL OR o.record <> n.record"""

DELIVERY_LAG_SUMMARY_SQL = """WITH d AS (
  SELECT DISTINCT delivery_id, file_path, arrived_at FROM pos_feed_lines),
l AS (
  SELECT *, regexp_extract(file_path, '([^/]+)/[^/]+$', 1) AS store_id,
    epoch_us(arrived_at - (CAST(strptime(regexp_extract(file_path, 'POS_TXN_([0-9]{8})\\.DAT$', 1), '%Y%m%d') AS DATE) + 1)::TIMESTAMP) / 3600e6 AS lag_hours,
    row_number() OVER (PARTITION BY file_path ORDER BY arrived_at, delivery_id) AS k,
    count(*) OVER (PARTITION BY file_path) AS n
  FROM d)
SELECT store_id, count(DISTINCT file_path) AS files, count(*) AS deliveries,
  count(DISTINCT file_path) FILTER (WHERE n >= 2) AS redelivered_files,
  max(lag_hours) AS max_lag_hours, avg(lag_hours) AS avg_lag_hours,
  CAST(count(*) FILTER (WHERE k = 1 AND lag_hours < 6) AS DOUBLE) / count(*) FILTER (WHERE k = 1) AS next_day_share
FROM l GROUP BY store_id"""

MISSING_STORE_DAYS_SQL = """WITH s AS (SELECT DISTINCT regexp_extract(file_path, '([^/]+)/[^/]+$', 1) AS store_id FROM pos_feed_lines),
cal AS (SELECT CAST(d AS DATE) AS run_date FROM range(DATE '2026-01-01', DATE '2026-04-01', INTERVAL 1 DAY) t(d)),
seen AS (SELECT DISTINCT regexp_extract(file_path, '([^/]+)/[^/]+$', 1) AS store_id,
           CAST(strptime(regexp_extract(file_path, 'POS_TXN_([0-9]{8})\\.DAT$', 1), '%Y%m%d') AS DATE) AS run_date
         FROM pos_feed_lines)
SELECT s.store_id, cal.run_date FROM s, cal
WHERE NOT EXISTS (SELECT 1 FROM seen WHERE seen.store_id = s.store_id AND seen.run_date = cal.run_date)"""

FEED_PREVIEW_SQL = SETTLED_CTE + """
SELECT line_no, txn_id, amount_paid, payment_mode FROM scanned
WHERE file_path = 'pos/STR001/POS_TXN_20260105.DAT' ORDER BY line_no LIMIT 20"""


TERMINAL_FAILURE_RATE_SQL = SETTLED_CTE + """
SELECT store_id, terminal_id, CAST(txn_timestamp AS DATE) AS txn_date, count(*) AS txns,
  count(*) FILTER (WHERE txn_status = 'FAILED') AS failed_txns,
  CAST(count(*) FILTER (WHERE txn_status = 'FAILED') AS DOUBLE) / count(*) AS failed_share,
  CAST(coalesce(sum(amount_paid) FILTER (WHERE txn_status = 'FAILED'), 0) AS DECIMAL(19,2)) AS failed_amount,
  CAST(coalesce(sum(bank_charge + customer_charge) FILTER (WHERE txn_status = 'FAILED'), 0) AS DECIMAL(19,2))
    AS failed_charges
FROM tx GROUP BY ALL"""

QUARANTINE_TREND_SQL = f"""WITH {CURRENT_LINES_CTE}, r AS (
  SELECT file_path,
    CAST(strptime(regexp_extract(file_path, 'POS_TXN_([0-9]{{8}})\\.DAT$', 1), '%Y%m%d') AS DATE) AS run_date,
    regexp_extract(file_path, '([^/]+)/[^/]+$', 1) AS store_id,
    {REJECT_REASON_SQL} AS reason
  FROM current_lines)
SELECT store_id, CAST(date_trunc('week', run_date) AS DATE) AS week, reason, count(*) AS lines,
  count(DISTINCT file_path) AS files
FROM r WHERE reason IS NOT NULL GROUP BY ALL"""

BANK_PAYOUT_SCHEDULE_SQL = SETTLED_CTE + f""", daily AS (
  SELECT partner_bank, run_date, count(*) AS txns,
    CAST(sum(bank_payable) AS DECIMAL(19,2)) AS total_bank_payable,
    CAST(sum(bank_charge) AS DECIMAL(19,2)) AS total_bank_charge
  FROM tx WHERE {_ROUTED} GROUP BY partner_bank, run_date)
SELECT *, CAST(sum(total_bank_payable) OVER (PARTITION BY partner_bank ORDER BY run_date
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(19,2)) AS cumulative_bank_payable
FROM daily"""

# Totals as first closed (first delivery of the day's file, lines of that date)
# against the final totals of the current lines, per store and transaction date.
CLOSED_DAY_DRIFT_SQL = f"""WITH d AS (SELECT DISTINCT file_path, delivery_id, arrived_at FROM pos_feed_lines),
r AS (
  SELECT delivery_id,
    row_number() OVER (PARTITION BY file_path ORDER BY arrived_at, delivery_id) = 1 AS is_first,
    row_number() OVER (PARTITION BY file_path ORDER BY arrived_at DESC, delivery_id DESC) = 1 AS is_last
  FROM d),
lines AS (
  SELECT DISTINCT l.file_path, l.delivery_id, l.line_no, l.record
  FROM pos_feed_lines l JOIN r USING (delivery_id) WHERE r.is_first OR r.is_last),
v AS (
  SELECT r.is_first, r.is_last, CAST({_TS} AS DATE) AS txn_date,
    TRY_CAST({_field(83, 92)} AS DECIMAL(9,2)) AS amount_paid,
    CAST(strptime(regexp_extract(file_path, 'POS_TXN_([0-9]{{8}})\\.DAT$', 1), '%Y%m%d') AS DATE) AS run_date,
    regexp_extract(file_path, '([^/]+)/[^/]+$', 1) AS store_id
  FROM lines JOIN r USING (delivery_id) WHERE ({REJECT_REASON_SQL}) IS NULL),
t AS (
  SELECT store_id, txn_date,
    count(*) FILTER (WHERE is_first AND txn_date = run_date) AS closed_txns,
    CAST(coalesce(sum(amount_paid) FILTER (WHERE is_first AND txn_date = run_date), 0) AS DECIMAL(19,2))
      AS closed_amount,
    count(*) FILTER (WHERE is_last) AS final_txns,
    CAST(coalesce(sum(amount_paid) FILTER (WHERE is_last), 0) AS DECIMAL(19,2)) AS final_amount
  FROM v GROUP BY store_id, txn_date)
SELECT store_id, txn_date, closed_txns, closed_amount, final_txns, final_amount,
  final_txns - closed_txns AS txn_change, CAST(final_amount - closed_amount AS DECIMAL(19,2)) AS amount_change
FROM t WHERE closed_txns <> final_txns OR closed_amount <> final_amount"""

CUSTOMER_STORE_SWITCHING_SQL = SETTLED_CTE + """, ps AS (
  SELECT cust_id, CAST(date_trunc('month', CAST(txn_timestamp AS DATE)) AS DATE) AS month, store_id,
    CAST(sum(amount_paid) AS DECIMAL(19,2)) AS amount
  FROM tx WHERE cust_id IS NOT NULL AND cust_id <> 'CUST10000' GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cust_id, month ORDER BY amount DESC, store_id ASC NULLS FIRST) AS rn
  FROM ps),
m AS (
  SELECT cust_id, month, count(*) AS stores, CAST(sum(amount) AS DECIMAL(19,2)) AS total_amount,
    max(store_id) FILTER (WHERE rn = 1) AS primary_store, max(amount) FILTER (WHERE rn = 1) AS primary_amount
  FROM ranked GROUP BY cust_id, month),
l AS (SELECT *, CASE WHEN lag(month) OVER (PARTITION BY cust_id ORDER BY month) = month - INTERVAL 1 MONTH
     THEN lag(primary_store) OVER (PARTITION BY cust_id ORDER BY month) END AS prev FROM m)
SELECT cust_id, month, stores, total_amount, primary_store,
  CASE WHEN total_amount <> 0 THEN CAST(primary_amount AS DOUBLE) / CAST(total_amount AS DOUBLE) END
    AS primary_share,
  CASE WHEN prev IS DISTINCT FROM primary_store THEN prev END AS switched_from
FROM l"""

CURRENCY_EXPOSURE_SQL = SETTLED_CTE + """
SELECT store_id, run_date, currency_code, count(*) AS txns,
  CAST(sum(amount_paid) AS DECIMAL(19,2)) AS total_amount,
  CAST(sum(bank_charge) AS DECIMAL(19,2)) AS total_bank_charge,
  CAST(sum(customer_charge) AS DECIMAL(19,2)) AS total_customer_charge
FROM tx WHERE currency_code IS DISTINCT FROM 'INR' GROUP BY store_id, run_date, currency_code"""

DOUBLE_SEND_EXPOSURE_SQL = SETTLED_CTE + """, seconds AS (
  SELECT c.file_path, c.line_no FROM current_lines c JOIN current_lines p
    ON p.delivery_id = c.delivery_id AND p.line_no = c.line_no - 1 AND p.record = c.record)
SELECT file_store AS store_id, CAST(date_trunc('month', run_date) AS DATE) AS month, count(*) AS double_sends,
  CAST(sum(amount_paid) AS DECIMAL(19,2)) AS total_amount,
  CAST(sum(bank_charge) AS DECIMAL(19,2)) AS total_bank_charge,
  CAST(sum(customer_charge) AS DECIMAL(19,2)) AS total_customer_charge
FROM tx JOIN seconds USING (file_path, line_no) GROUP BY ALL"""

TERMINAL_KIOSK_MIX_SQL = SETTLED_CTE + """, t AS (
  SELECT store_id, CAST(date_trunc('week', CAST(txn_timestamp AS DATE)) AS DATE) AS week, terminal_id,
    count(*) AS txns, CAST(sum(amount_paid) AS DECIMAL(19,2)) AS total_amount
  FROM tx GROUP BY ALL)
SELECT store_id, week, terminal_id,
  CASE WHEN terminal_id IN ('T01', 'T02') THEN 'N' ELSE 'Y' END AS is_self_kiosk, txns, total_amount,
  CAST(txns AS DOUBLE) / CAST(sum(txns) OVER (PARTITION BY store_id, week) AS DOUBLE) AS txn_share,
  CASE WHEN sum(total_amount) OVER (PARTITION BY store_id, week) <> 0
    THEN CAST(total_amount AS DOUBLE) / CAST(sum(total_amount) OVER (PARTITION BY store_id, week) AS DOUBLE)
  END AS amount_share
FROM t"""
