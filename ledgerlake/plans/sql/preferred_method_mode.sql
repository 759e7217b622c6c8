-- most frequent method per customer among successful payments, ties alphabetical
WITH c AS (
  SELECT customer_no, method, count(*) AS n FROM {{stg_payments}} s
  WHERE is_successful AND customer_no IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY customer_no ORDER BY n DESC, method) AS rn,
         sum(n) OVER (PARTITION BY customer_no) AS total FROM c
)
SELECT customer_no, method AS preferred_method, n AS method_count, round(n / total, 4) AS method_share FROM r WHERE rn = 1
