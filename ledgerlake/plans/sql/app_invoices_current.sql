-- newest saved version of each application invoice, status normalised
SELECT id, org_id, invoice_no, customer_id, issue_date, due_date, total_amount, paid_amount,
       total_amount - coalesce(paid_amount, 0) AS remaining, lower(trim(status)) AS status,
       CAST(updated_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS updated_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY id
    ORDER BY updated_at DESC, paid_amount DESC NULLS LAST, status DESC NULLS LAST,
             (org_id IS NOT NULL AND customer_id IS NOT NULL AND due_date IS NOT NULL) DESC) AS rn
  FROM app_invoices
) WHERE rn = 1
