-- one payment per order number from its newest delivery
WITH o AS (
  SELECT * FROM (
    SELECT *, try_cast(split_part(trim(order_id), '.', 1) AS BIGINT) AS order_no,
           row_number() OVER (PARTITION BY try_cast(split_part(trim(order_id), '.', 1) AS BIGINT)
                              ORDER BY ingested_at DESC,
                                       -- equal ingest times: the greatest row of the used columns wins, NULL lowest
                                       order_id DESC NULLS LAST, customer_id DESC NULLS LAST, customer_email DESC NULLS LAST, order_date DESC NULLS LAST, payment_date DESC NULLS LAST, payment_status DESC NULLS LAST, order_status DESC NULLS LAST, order_amount DESC NULLS LAST, payment_method DESC NULLS LAST, shipping_country DESC NULLS LAST) AS rn
    FROM shop_orders
  ) WHERE rn = 1
), m AS {{load_code_maps}},
r AS (
  SELECT upper(trim(currency)) AS currency, effective_date, max(rate_to_vnd) AS rate
  FROM fx_rates WHERE rate_to_vnd IS NOT NULL AND effective_date IS NOT NULL GROUP BY 1, 2
), p AS (
  SELECT o.order_no AS payment_id, try_cast(split_part(trim(o.customer_id), '.', 1) AS BIGINT) AS customer_no,
         lower(trim(o.customer_email)) AS customer_email,
         CAST(o.order_date AT TIME ZONE 'UTC' AS DATE) AS order_date,
         CAST(o.payment_date AT TIME ZONE 'UTC' AS DATE) AS payment_date,
         CASE WHEN nullif(lower(trim(o.payment_status)), '') IS NOT NULL THEN lower(trim(o.payment_status))
              WHEN lower(trim(o.order_status)) IN ('delivered', 'shipped') THEN 'paid'
              WHEN lower(trim(o.order_status)) IN ('cancelled', 'returned') THEN 'refunded'
              ELSE 'pending' END AS status,
         cc.target_code AS currency, coalesce(pm.target_code, 'other') AS method, o.order_amount
  FROM o
  LEFT JOIN m cc ON cc.map_name = 'country_currency' AND cc.code = lower(trim(o.shipping_country))
  LEFT JOIN m pm ON pm.map_name = 'payment_method' AND pm.code = lower(trim(o.payment_method))
), q AS (
  SELECT p.*, CASE WHEN currency = 'VND' THEN 1.0 ELSE
           (SELECT r.rate FROM r WHERE r.currency = p.currency AND r.effective_date <= p.order_date
            ORDER BY r.effective_date DESC LIMIT 1) END AS rate
  FROM p
)
SELECT payment_id, customer_no, customer_email, order_date, payment_date, status, currency,
       order_amount * rate AS amount_vnd, method,
       coalesce(status = 'paid' AND order_amount * rate > 0, false) AS is_successful
FROM q
