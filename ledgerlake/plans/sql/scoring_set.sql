-- open legacy invoices with risk features and customer recency, frequency and segment as of 2025-01-01
WITH s AS {{stg_ar_invoices}},
r AS (SELECT r.* FROM {{ftr_invoice_risk}} r JOIN s USING (invoice_id) WHERE s.is_open),
h AS (SELECT * FROM s WHERE posting_date <= DATE '2025-01-01'),
c AS (
  SELECT customer_code, CAST(DATE '2025-01-01' - max(posting_date) AS INTEGER) AS cust_recency_days,
         count(*) FILTER (WHERE posting_date >= DATE '2024-01-01') AS cust_frequency_ltm,
         coalesce(sum(amount_vnd) FILTER (WHERE posting_date >= DATE '2024-01-01'), 0.0) AS cust_revenue_ltm
  FROM h GROUP BY customer_code
)
SELECT r.invoice_id, r.customer_code, r.amount_vnd, r.is_overdue_30, r.is_overdue_60, r.amount_log, r.days_to_due,
       c.cust_recency_days, c.cust_frequency_ltm, c.cust_revenue_ltm,
       CASE WHEN c.cust_revenue_ltm > 500000000 AND c.cust_frequency_ltm > 10 THEN 'VIP'
            WHEN c.cust_revenue_ltm > 100000000 THEN 'High Value' WHEN c.cust_recency_days > 90 THEN 'Inactive'
            ELSE 'Regular' END AS customer_segment
FROM r LEFT JOIN c USING (customer_code)
