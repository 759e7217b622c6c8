-- receivable aging buckets of tenant 1 as of 2025-01-01, five rows always
WITH c AS {{app_invoices_current}},
docs AS (
  SELECT remaining,
         CASE WHEN due_date > DATE '2025-01-01' THEN 'not_due'
              WHEN DATE '2025-01-01' - due_date <= 30 THEN '0-30' WHEN DATE '2025-01-01' - due_date <= 60 THEN '31-60'
              WHEN DATE '2025-01-01' - due_date <= 90 THEN '61-90' ELSE '>90' END AS bucket
  FROM c WHERE org_id = 1 AND status IN ('posted', 'partial', 'overdue') AND remaining > 0 AND due_date IS NOT NULL
), b AS (SELECT * FROM (VALUES ('not_due'), ('0-30'), ('31-60'), ('61-90'), ('>90')) t(bucket)),
g AS (
  SELECT b.bucket, count(docs.remaining) AS invoice_count, coalesce(sum(docs.remaining), 0) AS amount
  FROM b LEFT JOIN docs USING (bucket) GROUP BY b.bucket
)
SELECT bucket, invoice_count, amount,
       coalesce(round(100.0 * CAST(amount AS DOUBLE) / nullif(CAST(sum(amount) OVER () AS DOUBLE), 0), 2), 0.0) AS pct_of_total
FROM g
