-- best revenue day per tenant and month, ties to the earliest day
WITH d AS (
  SELECT org_id, issue_date AS day, CAST(sum(total_amount) AS DOUBLE) AS revenue FROM {{app_invoices_current}} i
  WHERE org_id IS NOT NULL AND status NOT IN ('draft', 'cancelled') GROUP BY 1, 2
), r AS (
  SELECT *, date_trunc('month', day) AS month,
         row_number() OVER (PARTITION BY org_id, date_trunc('month', day) ORDER BY revenue DESC, day) AS rn,
         sum(revenue) OVER (PARTITION BY org_id, date_trunc('month', day)) AS month_revenue
  FROM d
)
SELECT org_id, CAST(month AS DATE) AS month, day AS peak_date, revenue AS peak_revenue, month_revenue FROM r WHERE rn = 1
