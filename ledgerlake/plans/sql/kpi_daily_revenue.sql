-- daily revenue mart from legacy invoices
SELECT posting_date, count(*) AS invoice_count, count(DISTINCT customer_code) AS customer_count,
       sum(amount_vnd) AS revenue_vnd, round(sum(amount_vnd) / count(*), 2) AS avg_invoice_vnd,
       sum(CASE WHEN NOT is_open THEN amount_vnd ELSE 0 END) AS collected_vnd,
       round(100.0 * sum(CASE WHEN NOT is_open THEN amount_vnd ELSE 0 END) / nullif(sum(amount_vnd), 0), 2) AS collected_pct
FROM {{stg_ar_invoices}} s WHERE posting_date IS NOT NULL
GROUP BY posting_date
