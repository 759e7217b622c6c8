-- tenant 1 revenue per day over the 30 days to 2025-01-01, zero-filled
WITH cal AS (SELECT CAST(x AS DATE) AS day FROM range(DATE '2024-12-03', DATE '2025-01-02', INTERVAL 1 DAY) t(x)),
r AS (SELECT issue_date AS day, CAST(sum(total_amount) AS DOUBLE) AS rev FROM {{app_invoices_current}} i
      WHERE org_id = 1 AND status NOT IN ('draft', 'cancelled') GROUP BY 1),
j AS (SELECT cal.day, coalesce(r.rev, 0.0) AS revenue FROM cal LEFT JOIN r USING (day))
SELECT day, revenue, sum(revenue) OVER () AS period_total, round(sum(revenue) OVER () / 30.0, 2) AS period_avg FROM j
