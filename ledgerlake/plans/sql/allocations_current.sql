-- newest version of each allocation with a positive amount and its target kind
SELECT id, org_id, payment_id, ar_invoice_id, ap_bill_id, allocated_amount,
       CASE WHEN ar_invoice_id IS NOT NULL AND ap_bill_id IS NULL THEN 'invoice'
            WHEN ap_bill_id IS NOT NULL AND ar_invoice_id IS NULL THEN 'bill' ELSE 'invalid' END AS target,
       CAST(updated_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS updated_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY id
                               ORDER BY updated_at DESC, allocated_amount DESC NULLS LAST, payment_id ASC) AS rn
  FROM payment_allocations
) WHERE rn = 1 AND allocated_amount > 0
