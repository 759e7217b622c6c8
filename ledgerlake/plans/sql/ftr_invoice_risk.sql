-- per-invoice risk features as of 2025-01-01 with the customer's prior history (correlated counts)
WITH s AS (SELECT * FROM {{stg_ar_invoices}} x WHERE posting_date <= DATE '2025-01-01'),
f AS (
  SELECT s.*, CAST(due_date - posting_date AS INTEGER) AS days_to_due,
         CASE WHEN due_date IS NULL THEN NULL
              WHEN is_open THEN greatest(CAST(DATE '2025-01-01' - due_date AS INTEGER), 0) ELSE 0 END AS days_past_due
  FROM s
)
SELECT invoice_id, customer_code, amount_vnd, days_to_due, days_past_due,
       CASE WHEN days_past_due > 30 THEN 1 ELSE 0 END AS is_overdue_30,
       CASE WHEN days_past_due > 60 THEN 1 ELSE 0 END AS is_overdue_60,
       CASE WHEN amount_vnd >= 0 THEN ln(1 + amount_vnd) END AS amount_log,
       (SELECT count(*) FROM s p WHERE p.customer_code = f.customer_code AND p.posting_date < f.posting_date)
         AS cust_prior_invoices,
       (SELECT count(*) FROM s p WHERE p.customer_code = f.customer_code AND p.posting_date < f.posting_date
          AND p.clear_date > p.due_date) AS cust_prior_late
FROM f
