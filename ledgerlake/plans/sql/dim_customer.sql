-- customer numbers from sales lines and shop orders
WITH s AS (
  SELECT try_cast(split_part(trim(customer_id), '.', 1) AS BIGINT) AS customer_no,
         CAST(strptime(CAST(month AS VARCHAR), '%Y%m') AS DATE) AS d
  FROM sales_snapshot
), o AS (
  SELECT try_cast(split_part(trim(customer_id), '.', 1) AS BIGINT) AS customer_no,
         try_cast(split_part(trim(order_id), '.', 1) AS BIGINT) AS order_no,
         CAST(order_date AT TIME ZONE 'UTC' AS DATE) AS d, nullif(lower(trim(customer_email)), '') AS email
  FROM shop_orders
), ids AS (
  SELECT customer_no FROM s WHERE customer_no IS NOT NULL
  UNION SELECT customer_no FROM o WHERE customer_no IS NOT NULL
)
SELECT ids.customer_no, md5(CAST(ids.customer_no AS VARCHAR)) AS customer_key,
       least((SELECT min(d) FROM s WHERE s.customer_no = ids.customer_no),
             (SELECT min(d) FROM o WHERE o.customer_no = ids.customer_no)) AS first_seen,
       greatest((SELECT max(d) FROM s WHERE s.customer_no = ids.customer_no),
                (SELECT max(d) FROM o WHERE o.customer_no = ids.customer_no)) AS last_seen,
       (SELECT count(DISTINCT order_no) FROM o WHERE o.customer_no = ids.customer_no) AS order_count,
       (SELECT count(*) FROM s WHERE s.customer_no = ids.customer_no) AS sales_line_count,
       (SELECT max(email) FROM o WHERE o.customer_no = ids.customer_no) AS email,
       ids.customer_no = 0 AS is_walk_in
FROM ids
