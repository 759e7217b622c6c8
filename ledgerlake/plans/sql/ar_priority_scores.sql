-- collection priority of open invoices: overdue, amount and risk points, tier and dense rank
WITH s AS (SELECT * FROM {{scoring_set}} x WHERE amount_vnd > 0),
p AS (
  SELECT *, CASE WHEN is_overdue_60 = 1 THEN 75 WHEN is_overdue_30 = 1 THEN 45 ELSE 0 END AS proxy FROM s
), sc AS (
  SELECT invoice_id, customer_code, amount_vnd,
         CASE WHEN proxy = 0 THEN 0 WHEN proxy <= 30 THEN 10 WHEN proxy <= 60 THEN 20 WHEN proxy <= 90 THEN 30 ELSE 40 END
           AS overdue_score,
         CASE WHEN amount_vnd >= 10000000 THEN 30 WHEN amount_vnd >= 5000000 THEN 20 WHEN amount_vnd >= 1000000 THEN 10
              ELSE 5 END AS amount_score,
         CASE customer_segment WHEN 'Inactive' THEN 15 WHEN 'Regular' THEN 5 WHEN 'High Value' THEN 2 WHEN 'VIP' THEN 0
              ELSE 0 END
         + CASE WHEN cust_recency_days > 180 THEN 10 WHEN cust_recency_days > 90 THEN 5 WHEN cust_recency_days > 30 THEN 2
                ELSE 0 END
         + CASE WHEN cust_frequency_ltm = 0 THEN 5 WHEN cust_frequency_ltm < 3 THEN 3 ELSE 0 END AS risk_score
  FROM p
)
SELECT *, overdue_score + amount_score + risk_score AS priority_score,
       CASE WHEN overdue_score + amount_score + risk_score >= 70 THEN 'URGENT'
            WHEN overdue_score + amount_score + risk_score >= 50 THEN 'HIGH'
            WHEN overdue_score + amount_score + risk_score >= 30 THEN 'MEDIUM' ELSE 'LOW' END AS priority_tier,
       CAST(dense_rank() OVER (ORDER BY overdue_score + amount_score + risk_score DESC) AS INTEGER) AS priority_rank
FROM sc
