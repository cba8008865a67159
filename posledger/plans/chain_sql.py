"""Reference SQL (DuckDB dialect) for the whole chain and the audits of the feed, used to test them."""

from __future__ import annotations

from posledger.plans.feed_reports_sql import CURRENT_LINES_CTE, REJECT_REASON_SQL, SETTLED_CTE
from posledger.plans.lake_jobs_sql import _GOLD_ROWS, _LAKE, BRONZE_CTE
from posledger.plans.settlement_sql import _BANK_LINE, _ROUTED

_SILVER = "store_id, txn_id, payment_mode, partner_bank, amount_paid, bank_payable, customer_payable, txn_timestamp, is_cash, is_self_kiosk"

HISTORY_BACKFILL_SQL = f"""WITH feed_silver AS ({SETTLED_CTE} SELECT *,
    CASE WHEN payment_mode IN ('UPI', 'CARD') THEN 'N' ELSE 'Y' END AS is_cash,
    CASE WHEN terminal_id IN ('T01', 'T02') THEN 'N' ELSE 'Y' END AS is_self_kiosk FROM tx),
lake_silver AS ({BRONZE_CTE} SELECT * FROM silver),
silver AS (SELECT {_SILVER} FROM feed_silver UNION ALL SELECT {_SILVER} FROM lake_silver)
""" + _GOLD_ROWS

# The settled feed of both tables: the same statement over their union.
_BOTH_FEEDS = SETTLED_CTE.replace("pos_feed_lines", "both_feeds").replace("WITH ", """WITH both_feeds AS (
  SELECT file_path, delivery_id, arrived_at, line_no, record FROM pos_feed_lines
  UNION ALL SELECT file_path, delivery_id, arrived_at, line_no, record FROM retry_feed_lines), """, 1)

REFUND_CANDIDATES_SQL = _BOTH_FEEDS + """SELECT f.file_path, f.line_no, f.file_store AS store_id, CAST(f.txn_timestamp AS DATE) AS txn_date,
  f.txn_id, f.cust_id, f.amount_paid, f.bank_charge, f.customer_charge, min(s.txn_timestamp) AS paid_at
FROM tx f JOIN tx s ON f.file_store = s.file_store AND f.cust_id = s.cust_id AND f.amount_paid = s.amount_paid
  AND s.txn_timestamp BETWEEN f.txn_timestamp AND f.txn_timestamp + INTERVAL 1 HOUR
WHERE f.txn_status = 'FAILED' AND s.txn_status = 'SUCCESS' AND f.cust_id <> 'CUST10000' GROUP BY ALL"""

MISSING_TXN_RANGES_SQL = SETTLED_CTE + f""", numbers AS (
  SELECT DISTINCT file_path, CAST(substr(txn_id, 4) AS BIGINT) AS number FROM tx WHERE regexp_full_match(txn_id, 'TXN[0-9]{{6}}')),
expected AS (SELECT file_path, unnest(range(1, max(number) + 1)) AS number FROM numbers GROUP BY 1),
missing AS (SELECT file_path, number, number - row_number() OVER (PARTITION BY file_path ORDER BY number) AS island
  FROM expected ANTI JOIN numbers USING (file_path, number)),
rejected AS (SELECT file_path, count(*) AS n FROM current_lines WHERE ({REJECT_REASON_SQL}) IS NOT NULL GROUP BY 1)
SELECT file_path, min(number) AS first_missing, max(number) AS last_missing, count(*) AS missing, coalesce(any_value(n), 0) AS rejected_lines,
  CAST(strptime(regexp_extract(file_path, 'POS_TXN_([0-9]{{8}})\\.DAT$', 1), '%Y%m%d') AS DATE) AS run_date,
  regexp_extract(file_path, '([^/]+)/[^/]+$', 1) AS store_id
FROM missing LEFT JOIN rejected USING (file_path) GROUP BY file_path, island"""

_REPAIRED = f"""WITH {CURRENT_LINES_CTE}, repairs AS (
  SELECT 'comment' AS repair, * REPLACE (substr(record, 1, 120) AS record) FROM current_lines WHERE length(record) > 120
  UNION ALL SELECT 'store_id', * REPLACE (substr(record, 1, 26) || substr(record, 28) AS record) FROM current_lines WHERE length(record) = 121)
SELECT * FROM repairs WHERE ({REJECT_REASON_SQL}) IS NULL
  AND (repair = 'comment' OR trim(substr(record, 21, 6)) = regexp_extract(file_path, '([^/]+)/[^/]+$', 1))"""

QUARANTINE_RECOVERY_SQL = SETTLED_CTE.replace(CURRENT_LINES_CTE, f"current_lines AS ({_REPAIRED})") + f"""
SELECT file_path, line_no, r.repair, run_date, file_store AS store_id, txn_id, payment_mode, partner_bank, txn_status, amount_paid,
  bank_payable, customer_payable FROM tx JOIN ({_REPAIRED}) r USING (file_path, line_no)"""

LAKE_STATUS_REPAIR_SQL = BRONZE_CTE + """SELECT source_file, _row_id, run_date, store_id, txn_id, amount_paid, bank_payable, customer_payable,
  CASE WHEN txn_status IS NULL AND currency_code = 'ESS' THEN 'SUCCESS' WHEN txn_status IS NULL AND currency_code = 'ED' THEN 'FAILED'
    ELSE txn_status END AS txn_status,
  txn_status IS NULL AND coalesce(currency_code IN ('ESS', 'ED'), false) AS repaired FROM silver"""

PURCHASE_RECOVERY_SQL = _BOTH_FEEDS + """, attempts AS (SELECT DISTINCT file_store, cust_id, amount_paid, txn_status, txn_timestamp FROM tx
  WHERE txn_status IN ('SUCCESS', 'FAILED') AND cust_id <> 'CUST10000'),
marked AS (SELECT *, coalesce(txn_timestamp - lag(txn_timestamp) OVER w > INTERVAL 3600 SECOND, false) AS apart FROM attempts
  WINDOW w AS (PARTITION BY file_store, cust_id, amount_paid ORDER BY txn_timestamp)),
numbered AS (SELECT *, sum(apart::INT) OVER (PARTITION BY file_store, cust_id, amount_paid ORDER BY txn_timestamp) AS purchase FROM marked),
purchases AS (SELECT file_store AS store_id, amount_paid, CAST(min(txn_timestamp) AS DATE) AS start_date,
  CASE WHEN count(DISTINCT txn_status) = 2 THEN 'recovered' WHEN min(txn_status) = 'FAILED' THEN 'lost' ELSE 'paid' END AS outcome
  FROM numbered GROUP BY file_store, cust_id, amount_paid, purchase)
SELECT store_id, start_date, count(*) AS purchases, count(*) FILTER (outcome = 'paid') AS paid,
  count(*) FILTER (outcome = 'recovered') AS recovered, count(*) FILTER (outcome = 'lost') AS lost,
  coalesce(sum(amount_paid) FILTER (outcome = 'recovered'), 0) AS recovered_amount,
  coalesce(sum(amount_paid) FILTER (outcome = 'lost'), 0) AS lost_amount FROM purchases GROUP BY 1, 2"""

CUSTOMER_STATEMENTS_SQL = _BOTH_FEEDS + """SELECT cust_id, CAST(date_trunc('month', run_date) AS DATE) AS month,
  row_number() OVER entries AS entry_no, file_path, line_no, txn_timestamp AS txn_at, file_store AS store_id, txn_id, payment_mode, txn_status,
  amount_paid, customer_charge, sum(customer_charge) OVER entries AS charge_to_date
FROM tx WHERE cust_id <> 'CUST10000'
WINDOW entries AS (PARTITION BY cust_id, date_trunc('month', run_date) ORDER BY txn_timestamp, file_path, line_no ROWS UNBOUNDED PRECEDING)"""


def _delivered(which: str, order: str) -> str:
    """The bank lines of each file's first or latest delivery, if it has several."""
    lines = f"""current_lines AS (SELECT DISTINCT file_path, delivery_id, line_no, record FROM pos_feed_lines
      WHERE delivery_id IN (SELECT delivery_id FROM (SELECT DISTINCT file_path, delivery_id, arrived_at FROM pos_feed_lines)
        QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY arrived_at {order}, delivery_id {order}) = 1
          AND count(*) OVER (PARTITION BY file_path) > 1))"""
    settled = SETTLED_CTE.replace(CURRENT_LINES_CTE, lines)
    return f"{which} AS ({settled} SELECT *, {_BANK_LINE} AS line FROM tx WHERE {_ROUTED})"


BANK_CORRECTIONS_SQL = f"""WITH {_delivered("old", "ASC")}, {_delivered("new", "DESC")}
SELECT coalesce(n.partner_bank, o.partner_bank) AS partner_bank, coalesce(n.file_store, o.file_store) AS store_id,
  coalesce(n.run_date, o.run_date) AS run_date, coalesce(n.file_path, o.file_path) AS file_path, coalesce(n.line_no, o.line_no) AS line_no,
  CASE WHEN o.line IS NULL THEN 'added' WHEN n.line IS NULL THEN 'withdrawn' ELSE 'altered' END AS change,
  o.bank_payable AS old_payable, n.bank_payable AS new_payable, coalesce(n.bank_payable, 0) - coalesce(o.bank_payable, 0) AS difference
FROM old o FULL JOIN new n ON o.file_path = n.file_path AND o.line_no = n.line_no AND coalesce(o.partner_bank, '') = coalesce(n.partner_bank, '')
WHERE o.line IS DISTINCT FROM n.line"""


def _profile(name: str) -> str:
    """The profile of one silver column; its values stay typed until they are shown."""
    return f"""SELECT month, '{name}' AS column_name, CAST(sum(n) AS BIGINT) AS row_count,
  CAST(coalesce(sum(n) FILTER (v IS NULL), 0) AS BIGINT) AS null_count, count(v) AS distinct_count,
  CAST(min(v) AS VARCHAR) AS least, CAST(max(v) AS VARCHAR) AS greatest,
  CAST(first(v ORDER BY n DESC, v) FILTER (v IS NOT NULL) AS VARCHAR) AS commonest, coalesce(max(n) FILTER (v IS NOT NULL), 0) AS commonest_count
FROM (SELECT CAST(date_trunc('month', run_date) AS DATE) AS month, {name} AS v, count(*) AS n FROM silver GROUP BY 1, 2) GROUP BY month"""


SILVER_PROFILE_SQL = BRONZE_CTE + " UNION ALL ".join(_profile(name) for name, _, _ in _LAKE)

_ALL_DELIVERIES = "current_lines AS (SELECT DISTINCT file_path, delivery_id, line_no, record FROM pos_feed_lines)"

SETTLED_HISTORY_SQL = SETTLED_CTE.replace(CURRENT_LINES_CTE, _ALL_DELIVERIES) + """, turns AS (
  SELECT delivery_id, arrived_at, row_number() OVER w AS turn, lead(arrived_at) OVER w AS until
  FROM (SELECT DISTINCT file_path, delivery_id, arrived_at FROM pos_feed_lines)
  WINDOW w AS (PARTITION BY file_path ORDER BY arrived_at, delivery_id)),
islands AS (SELECT *, turn - row_number() OVER (PARTITION BY file_path, line_no, record ORDER BY turn) AS island FROM tx JOIN turns USING (delivery_id))
SELECT file_path, line_no, min(arrived_at) AS valid_from, CASE WHEN NOT bool_or(until IS NULL) THEN max(until) END AS valid_to, run_date,
  file_store AS store_id, txn_id, cust_id, payment_mode, partner_bank, amount_paid, bank_payable, customer_payable, txn_status
FROM islands GROUP BY file_path, line_no, record, island, run_date, file_store, txn_id, cust_id, payment_mode, partner_bank, amount_paid,
  bank_payable, customer_payable, txn_status HAVING bool_or(until IS NULL) OR max(until) > min(arrived_at)"""
