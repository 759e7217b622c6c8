-- invoice fact with allocations rolled up
WITH i AS {{app_invoices_current}}, a AS {{allocations_current}}, p AS {{app_payments_current}},
r AS (
  SELECT a.ar_invoice_id, sum(a.allocated_amount) AS allocated, max(p.transaction_date) AS last_payment_date
  FROM a LEFT JOIN p ON p.id = a.payment_id WHERE a.target = 'invoice' GROUP BY 1
)
SELECT i.id, i.org_id, i.total_amount, coalesce(r.allocated, 0) AS allocated,
       i.total_amount - coalesce(r.allocated, 0) AS unallocated,
       CASE WHEN i.total_amount > 0 THEN round(CAST(coalesce(r.allocated, 0) AS DOUBLE) / CAST(i.total_amount AS DOUBLE), 4)
       END AS collection_rate,
       r.last_payment_date,
       CASE WHEN i.total_amount > 0 AND coalesce(r.allocated, 0) >= i.total_amount
            THEN CAST(r.last_payment_date - i.issue_date AS INTEGER) END AS days_to_collect
FROM i LEFT JOIN r ON r.ar_invoice_id = i.id
