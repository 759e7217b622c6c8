-- working-capital metrics per tenant as of 2025-01-01
WITH i AS {{app_invoices_current}},
b AS (
  SELECT * FROM (
    SELECT *, total_amount - coalesce(paid_amount, 0) AS remaining, lower(trim(status)) AS st,
           row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, paid_amount DESC NULLS LAST,
                              status DESC NULLS LAST,
                              (org_id IS NOT NULL AND supplier_id IS NOT NULL AND due_date IS NOT NULL) DESC) AS rn
    FROM ap_bills) WHERE rn = 1
), p AS {{app_payments_current}},
orgs AS (SELECT org_id FROM i WHERE org_id IS NOT NULL UNION SELECT org_id FROM b WHERE org_id IS NOT NULL
         UNION SELECT org_id FROM p WHERE org_id IS NOT NULL),
m AS (
  SELECT orgs.org_id,
    coalesce((SELECT CAST(sum(remaining) AS DOUBLE) FROM i WHERE i.org_id = orgs.org_id
              AND status IN ('posted', 'partial', 'overdue')), 0) AS open_ar,
    coalesce((SELECT CAST(sum(total_amount) AS DOUBLE) FROM i WHERE i.org_id = orgs.org_id
              AND status NOT IN ('draft', 'cancelled') AND issue_date >= DATE '2024-12-02'
              AND issue_date < DATE '2025-01-01'), 0) AS sales_30d,
    coalesce((SELECT CAST(sum(remaining) AS DOUBLE) FROM b WHERE b.org_id = orgs.org_id
              AND st IN ('unpaid', 'posted', 'partial')), 0) AS open_ap,
    coalesce((SELECT CAST(sum(total_amount) AS DOUBLE) FROM b WHERE b.org_id = orgs.org_id
              AND st NOT IN ('draft', 'cancelled') AND issue_date >= DATE '2024-12-02'
              AND issue_date < DATE '2025-01-01'), 0) AS purchases_30d,
    coalesce((SELECT CAST(sum(amount) AS DOUBLE) FROM p WHERE p.org_id = orgs.org_id
              AND transaction_date <= DATE '2025-01-01'), 0) AS cash
  FROM orgs
)
SELECT org_id, open_ar, sales_30d, round(open_ar / nullif(sales_30d, 0) * 30, 2) AS dso, open_ap, purchases_30d,
       round(open_ap / nullif(purchases_30d, 0) * 30, 2) AS dpo,
       round(open_ar / nullif(sales_30d, 0) * 30, 2) - round(open_ap / nullif(purchases_30d, 0) * 30, 2) AS ccc,
       cash, cash + open_ar - open_ap AS working_capital
FROM m
