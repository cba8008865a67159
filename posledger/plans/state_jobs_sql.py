"""Reference SQL (DuckDB dialect) for stored tables and streams, used to test them.

Each statement states the final table a job or stream must reach, computed in
one pass over the raw tables registered as views under their names.
"""

from __future__ import annotations

from posledger.plans.feed_reports_sql import REJECT_REASON_SQL, SETTLED_CTE, _TS

SETTLED_TABLE_SQL = SETTLED_CTE + """
SELECT run_date, file_store AS store_id, line_no, delivery_id, txn_id, cust_id, payment_mode, partner_bank,
  amount_paid, bank_charge, bank_payable, customer_charge, customer_payable, txn_status FROM tx"""

STREAM_STORE_TOTALS_SQL = SETTLED_CTE + """
SELECT file_store AS store_id, run_date, count(*) AS txns, CAST(sum(amount_paid) AS DECIMAL(19,2)) AS total_amount,
  CAST(sum(bank_payable) AS DECIMAL(19,2)) AS total_bank_payable,
  CAST(sum(customer_payable) AS DECIMAL(19,2)) AS total_customer_payable
FROM tx GROUP BY 1, 2"""

DAILY_SALES_MERGE_SQL = SETTLED_CTE + """
SELECT CAST(txn_timestamp AS DATE) AS txn_date, store_id, count(*) AS txns,
  CAST(sum(amount_paid) AS DECIMAL(19,2)) AS total_amount, CAST(sum(bank_payable) AS DECIMAL(19,2)) AS total_bank_payable,
  CAST(sum(customer_payable) AS DECIMAL(19,2)) AS total_customer_payable
FROM tx GROUP BY 1, 2"""

DAILY_CLOSE_SQL = SETTLED_CTE + """, silver AS (
  SELECT txn_id, store_id, payment_mode, partner_bank, amount_paid, bank_payable, customer_payable, txn_timestamp,
    CASE WHEN payment_mode IN ('UPI', 'CARD') THEN 'N' ELSE 'Y' END AS is_cash,
    CASE WHEN terminal_id IN ('T01', 'T02') THEN 'N' ELSE 'Y' END AS is_self_kiosk
  FROM tx WHERE run_date = DATE '2026-02-14')
SELECT 'daily_store_sales' AS summary, strftime(CAST(txn_timestamp AS DATE), '%Y-%m-%d') AS key1,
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

STREAM_HOURLY_SALES_SQL = f"""WITH lines AS (SELECT DISTINCT file_path, delivery_id, arrived_at, line_no, record FROM pos_feed_lines),
first AS (SELECT * FROM lines
          QUALIFY row_number() OVER (PARTITION BY file_path, line_no ORDER BY arrived_at, delivery_id) = 1),
valid AS (SELECT arrived_at, regexp_extract(file_path, '([^/]+)/[^/]+$', 1) AS store_id, {_TS} AS ts,
            CAST(substr(record, 84, 9) AS DECIMAL(9,2)) AS amount_paid
          FROM first WHERE ({REJECT_REASON_SQL}) IS NULL),
arr AS (SELECT arrived_at, max(ts) AS mx FROM valid GROUP BY arrived_at),
marks AS (SELECT arrived_at, max(mx) OVER (ORDER BY arrived_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
          FROM arr)
SELECT store_id, date_trunc('hour', ts) AS window_start, count(*) AS txns,
  CAST(sum(amount_paid) AS DECIMAL(19,2)) AS total_amount
FROM valid JOIN marks USING (arrived_at)
WHERE m IS NULL OR date_trunc('hour', ts) + INTERVAL 1 HOUR >= m - INTERVAL 3 DAY
GROUP BY 1, 2"""
