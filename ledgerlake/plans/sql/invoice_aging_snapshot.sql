-- aging snapshot of current application invoices as of 2025-01-01
WITH c AS {{app_invoices_current}},
a AS (
  SELECT *, CASE WHEN due_date IS NULL THEN NULL
                 WHEN DATE '2025-01-01' - due_date > 0 THEN CAST(DATE '2025-01-01' - due_date AS INTEGER) ELSE 0 END
            AS days_overdue
  FROM c WHERE status NOT IN ('draft', 'cancelled')
)
SELECT id, org_id, customer_id, due_date, remaining, days_overdue,
       CASE WHEN remaining <= 0 THEN 'paid' WHEN due_date IS NULL THEN 'unknown'
            WHEN due_date > DATE '2025-01-01' THEN 'not_due' WHEN days_overdue <= 30 THEN '0-30'
            WHEN days_overdue <= 60 THEN '31-60' WHEN days_overdue <= 90 THEN '61-90' ELSE '>90' END AS bucket,
       remaining > 0 AND days_overdue > 0 AS is_overdue, days_overdue > 60 AND remaining > 0 AS is_high_risk
FROM a
