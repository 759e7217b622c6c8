-- row counts and key null rates of the main tables
WITH r AS (
  SELECT 'bank_txns' AS table_name, 'booking_id' AS column_name, count(*) AS row_count,
         count(*) FILTER (WHERE booking_id IS NULL) AS null_count FROM bank_txns
  UNION ALL SELECT 'shop_orders', 'order_id', count(*), count(*) FILTER (WHERE order_id IS NULL) FROM shop_orders
  UNION ALL SELECT 'sales_snapshot', 'customer_id', count(*), count(*) FILTER (WHERE customer_id IS NULL) FROM sales_snapshot
  UNION ALL SELECT 'ar_invoices_raw', 'invoice_id', count(*), count(*) FILTER (WHERE invoice_id IS NULL) FROM ar_invoices_raw
  UNION ALL SELECT 'app_invoices', 'org_id', count(*), count(*) FILTER (WHERE org_id IS NULL) FROM app_invoices
)
SELECT *, CAST(null_count AS DOUBLE) / nullif(row_count, 0) AS null_rate,
       CASE WHEN row_count < 1 OR coalesce(CAST(null_count AS DOUBLE) / nullif(row_count, 0), 0) > 0 THEN 'FAIL'
            ELSE 'PASS' END AS status
FROM r
