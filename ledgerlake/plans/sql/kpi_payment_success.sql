-- daily payment success by method
WITH f AS (SELECT *, coalesce(payment_date, order_date) AS pay_date FROM {{stg_payments}} s)
SELECT pay_date, method, count(*) AS attempt_count, count(*) FILTER (WHERE is_successful) AS success_count,
       count(*) FILTER (WHERE status = 'failed') AS failed_count, count(*) FILTER (WHERE status = 'refunded') AS refund_count,
       count(DISTINCT CASE WHEN is_successful THEN customer_no END) AS customer_count,
       coalesce(sum(amount_vnd) FILTER (WHERE is_successful), 0) AS success_amount_vnd,
       round(100.0 * count(*) FILTER (WHERE is_successful) / count(*), 2) AS success_rate_pct
FROM f WHERE pay_date IS NOT NULL GROUP BY pay_date, method
