-- header KPIs of the receivable and payable listings per tenant as of 2025-01-01
WITH i AS {{app_invoices_current}},
b AS (
  SELECT org_id, total_amount - coalesce(paid_amount, 0) AS remaining, due_date, issue_date, lower(trim(status)) AS status
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, paid_amount DESC NULLS LAST,
                                     status DESC NULLS LAST,
                                     (org_id IS NOT NULL AND supplier_id IS NOT NULL AND due_date IS NOT NULL) DESC) AS rn
        FROM ap_bills) WHERE rn = 1
), u AS (
  SELECT 'AR' AS side, org_id, remaining, due_date, issue_date, status FROM i
  UNION ALL SELECT 'AP', org_id, remaining, due_date, issue_date, status FROM b
)
SELECT org_id, side, count(*) AS unpaid_count,
       CAST(coalesce(sum(remaining) FILTER (WHERE due_date < DATE '2025-01-01'), 0) AS DOUBLE) AS overdue_amount,
       count(*) FILTER (WHERE due_date BETWEEN DATE '2025-01-02' AND DATE '2025-01-08') AS due_soon_count,
       round(avg(DATE '2025-01-01' - issue_date), 2) AS mean_age_days
FROM u WHERE org_id IS NOT NULL AND status NOT IN ('draft', 'cancelled', 'paid') AND remaining > 0
GROUP BY org_id, side
