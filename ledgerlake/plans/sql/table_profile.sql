-- rows, date range and distinct days of each raw table
SELECT 'bank_txns' AS table_name, count(*) AS row_count, min(CAST(bookg_dt_tm_gmt AT TIME ZONE 'UTC' AS DATE)) AS min_date,
       max(CAST(bookg_dt_tm_gmt AT TIME ZONE 'UTC' AS DATE)) AS max_date,
       count(DISTINCT CAST(bookg_dt_tm_gmt AT TIME ZONE 'UTC' AS DATE)) AS distinct_days,
       count(*) FILTER (WHERE bookg_dt_tm_gmt IS NULL) AS null_dates FROM bank_txns
UNION ALL
SELECT 'shop_orders', count(*), min(CAST(order_date AT TIME ZONE 'UTC' AS DATE)), max(CAST(order_date AT TIME ZONE 'UTC' AS DATE)),
       count(DISTINCT CAST(order_date AT TIME ZONE 'UTC' AS DATE)), count(*) FILTER (WHERE order_date IS NULL) FROM shop_orders
UNION ALL
SELECT 'sales_snapshot', count(*), min(snapshot_date), max(snapshot_date), count(DISTINCT snapshot_date),
       count(*) FILTER (WHERE snapshot_date IS NULL) FROM sales_snapshot
UNION ALL
SELECT 'app_invoices', count(*), min(issue_date), max(issue_date), count(DISTINCT issue_date),
       count(*) FILTER (WHERE issue_date IS NULL) FROM app_invoices
UNION ALL
SELECT 'app_payments', count(*), min(transaction_date), max(transaction_date), count(DISTINCT transaction_date),
       count(*) FILTER (WHERE transaction_date IS NULL) FROM app_payments
