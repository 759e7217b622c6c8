-- invoices posted per day with open/paid split, aging counts, days to clear and collection rate
WITH f AS (
  SELECT x.*, s.posting_date, s.is_open
  FROM {{fact_ar_invoices}} x JOIN {{stg_ar_invoices}} s USING (invoice_id)
)
SELECT posting_date, count(*) AS invoice_count, count(*) FILTER (WHERE is_open) AS open_count,
       count(*) FILTER (WHERE NOT is_open) AS paid_count, sum(open_vnd) AS open_vnd, sum(paid_vnd) AS paid_vnd,
       count(*) FILTER (WHERE overdue_tier = '1-30') AS overdue_1_30,
       count(*) FILTER (WHERE overdue_tier = '31-60') AS overdue_31_60,
       count(*) FILTER (WHERE overdue_tier = '61-90') AS overdue_61_90,
       count(*) FILTER (WHERE overdue_tier = '90+') AS overdue_90_plus,
       round(avg(days_to_clear) FILTER (WHERE NOT is_open), 2) AS avg_days_to_clear,
       round(100.0 * sum(paid_vnd) / nullif(sum(open_vnd) + sum(paid_vnd), 0), 2) AS collection_rate_pct
FROM f WHERE posting_date IS NOT NULL
GROUP BY posting_date
