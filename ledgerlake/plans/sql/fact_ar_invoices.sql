-- AR invoice fact as of 2025-01-01
WITH s AS {{stg_ar_invoices}},
f AS (
  SELECT *, CASE WHEN NOT is_open THEN 'PAID' WHEN due_date < DATE '2025-01-01' THEN 'OVERDUE' ELSE 'OPEN' END AS status
  FROM s
), g AS (
  SELECT *, CASE WHEN status = 'OVERDUE' THEN CAST(DATE '2025-01-01' - due_date AS INTEGER)
                 WHEN is_open AND due_date IS NULL THEN NULL ELSE 0 END AS days_overdue
  FROM f
)
SELECT invoice_id, customer_code,
       CASE WHEN is_open THEN amount_vnd ELSE 0.0 END AS open_vnd,
       CASE WHEN NOT is_open THEN amount_vnd ELSE 0.0 END AS paid_vnd,
       status, days_overdue,
       CASE WHEN days_overdue IS NULL THEN NULL WHEN days_overdue = 0 THEN 'CURRENT' WHEN days_overdue <= 30 THEN '1-30'
            WHEN days_overdue <= 60 THEN '31-60' WHEN days_overdue <= 90 THEN '61-90' ELSE '90+' END AS overdue_tier,
       CASE WHEN amount_vnd < 10000000 THEN 'LOW' WHEN amount_vnd < 100000000 THEN 'MEDIUM'
            WHEN amount_vnd IS NOT NULL THEN 'HIGH' END AS value_class,
       CAST(due_date - posting_date AS INTEGER) AS days_to_due, days_to_clear
FROM g
