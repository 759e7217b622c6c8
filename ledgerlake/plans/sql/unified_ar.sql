-- legacy and application invoices in one training table
WITH u AS (
  SELECT 'legacy' AS data_source, CAST(invoice_id AS VARCHAR) AS id, amount_vnd, posting_date AS issue_date, due_date,
         clear_date AS paid_date FROM {{stg_ar_invoices}} s
  UNION ALL
  SELECT 'app', CAST(id AS VARCHAR), CAST(total_amount AS DOUBLE), issue_date, due_date,
         CASE WHEN status = 'paid' THEN CAST(updated_at AS DATE) END
  FROM {{app_invoices_current}} i WHERE status NOT IN ('cancelled', 'draft')
), l AS (SELECT *, CAST(paid_date - due_date AS INTEGER) AS days_late FROM u)
SELECT data_source || ':' || id AS invoice_key, data_source, amount_vnd, issue_date, due_date, paid_date,
       CAST(due_date - issue_date AS INTEGER) AS term_days,
       CASE WHEN amount_vnd < 10000000 THEN 'small' WHEN amount_vnd < 100000000 THEN 'medium'
            WHEN amount_vnd IS NOT NULL THEN 'large' END AS amount_class,
       days_late,
       CASE WHEN days_late IS NULL THEN NULL WHEN days_late <= 0 THEN 'on_time' WHEN days_late <= 30 THEN '1_30'
            WHEN days_late <= 60 THEN '31_60' ELSE '60_plus' END AS overdue_class,
       CASE WHEN days_late <= 0 THEN 1 WHEN days_late > 0 THEN 0 END AS label_on_time
FROM l
