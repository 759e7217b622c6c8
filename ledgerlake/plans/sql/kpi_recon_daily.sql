-- daily AR balance check
WITH g AS (
  SELECT posting_date, sum(coalesce(amount_vnd, 0)) AS issued_vnd,
         sum(CASE WHEN NOT is_open THEN coalesce(amount_vnd, 0) ELSE 0 END) AS collected_vnd,
         sum(CASE WHEN is_open THEN coalesce(amount_vnd, 0) ELSE 0 END) AS outstanding_vnd
  FROM {{stg_ar_invoices}} s WHERE posting_date IS NOT NULL GROUP BY posting_date
)
SELECT posting_date, issued_vnd, collected_vnd, outstanding_vnd,
       issued_vnd - collected_vnd - outstanding_vnd AS balance_diff_vnd,
       round(100.0 * collected_vnd / nullif(issued_vnd, 0), 2) AS collected_pct,
       abs(issued_vnd - collected_vnd - outstanding_vnd) < 1 AS is_balanced
FROM g
