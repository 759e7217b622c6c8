-- gaps between a customer's successful payments, straight from LAG over every payment
WITH p AS (
  SELECT * FROM {{stg_payments}} s
  WHERE is_successful AND customer_no IS NOT NULL AND payment_date IS NOT NULL
), g AS (
  SELECT *, CAST(payment_date - lag(payment_date) OVER (PARTITION BY customer_no ORDER BY payment_date) AS INTEGER) AS gap
  FROM p
)
SELECT customer_no, min(method) AS preferred_method, avg(gap) AS avg_gap_days, stddev_samp(gap) AS stddev_gap_days,
       min(gap) AS min_gap_days, max(gap) AS max_gap_days, avg(amount_vnd) AS avg_amount_vnd,
       sum(amount_vnd) AS total_amount_vnd, count(*) AS payment_count
FROM g GROUP BY customer_no
