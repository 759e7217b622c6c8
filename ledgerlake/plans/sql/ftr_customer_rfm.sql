-- recency, frequency and monetary features per customer as of 2025-01-01 (last 12 months from 2024-01-01)
WITH l AS (
  SELECT try_cast(split_part(trim(customer_code), '.', 1) AS BIGINT) AS customer_no, month_date, revenue
  FROM {{stg_sales_lines}} s
), c AS (
  SELECT customer_no, count(*) AS total_orders, sum(revenue) AS total_revenue, avg(revenue) AS avg_order_value,
         min(month_date) AS first_order_date, max(month_date) AS last_order_date,
         count(*) FILTER (WHERE month_date >= DATE '2024-01-01') AS frequency_ltm,
         coalesce(sum(revenue) FILTER (WHERE month_date >= DATE '2024-01-01'), 0.0) AS monetary_ltm
  FROM l WHERE customer_no IS NOT NULL GROUP BY customer_no
), p AS (
  SELECT customer_no, count(*) AS payments_ltm, sum(amount_vnd) AS paid_ltm FROM {{stg_payments}} x
  WHERE is_successful AND customer_no IS NOT NULL AND payment_date >= DATE '2024-01-01' GROUP BY customer_no
)
SELECT c.customer_no, total_orders, total_revenue, avg_order_value, first_order_date, last_order_date,
       CAST(DATE '2025-01-01' - last_order_date AS INTEGER) AS recency_days, frequency_ltm, monetary_ltm,
       coalesce(p.payments_ltm, 0) AS payments_ltm, coalesce(p.paid_ltm, 0.0) AS paid_ltm,
       CASE WHEN frequency_ltm = 0 THEN 0.0 ELSE round(coalesce(p.payments_ltm, 0) / frequency_ltm, 4) END
         AS completion_rate,
       CASE WHEN monetary_ltm > 500000000 AND frequency_ltm > 10 THEN 'VIP' WHEN monetary_ltm > 100000000 THEN 'High Value'
            WHEN DATE '2025-01-01' - last_order_date > 90 THEN 'Inactive' ELSE 'Regular' END AS segment
FROM c LEFT JOIN p USING (customer_no)
