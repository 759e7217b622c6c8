-- tenant 1 cash ledger: receivable invoices, payable bills and payments
WITH i AS {{app_invoices_current}}, p AS {{app_payments_current}},
b AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, paid_amount DESC NULLS LAST,
                                               status DESC NULLS LAST,
                                               (org_id IS NOT NULL AND supplier_id IS NOT NULL AND due_date IS NOT NULL) DESC) AS rn
                 FROM ap_bills) WHERE rn = 1
)
SELECT 'AR_INVOICE' AS entry_type, id AS entry_id, issue_date AS entry_date, 'in' AS direction, total_amount AS amount,
       invoice_no AS reference FROM i WHERE org_id = 1 AND status NOT IN ('draft', 'cancelled')
UNION ALL
SELECT 'AP_BILL', id, issue_date, 'out', total_amount, bill_no FROM b
WHERE org_id = 1 AND lower(trim(status)) NOT IN ('draft', 'cancelled')
UNION ALL
SELECT 'PAYMENT', id, transaction_date, 'in', amount, reference_code FROM p WHERE org_id = 1
