-- shipments of orders whose newest delivery has a shipping date
WITH o AS (
  SELECT * FROM (
    SELECT *, try_cast(split_part(trim(order_id), '.', 1) AS BIGINT) AS order_no,
           row_number() OVER (PARTITION BY try_cast(split_part(trim(order_id), '.', 1) AS BIGINT)
                              ORDER BY ingested_at DESC, order_id DESC NULLS LAST, customer_id DESC NULLS LAST, order_status DESC NULLS LAST, shipping_date DESC NULLS LAST, delivery_date DESC NULLS LAST, carrier DESC NULLS LAST, ratings DESC NULLS LAST) AS rn
    FROM shop_orders
  ) WHERE rn = 1 AND shipping_date IS NOT NULL
), m AS {{load_code_maps}},
s AS (
  SELECT o.order_no AS shipment_id, try_cast(split_part(trim(o.customer_id), '.', 1) AS BIGINT) AS customer_no,
         CAST(o.shipping_date AT TIME ZONE 'UTC' AS DATE) AS ship_date,
         CAST(o.delivery_date AT TIME ZONE 'UTC' AS DATE) AS delivery_date,
         coalesce(c.target_code, 'OTHER') AS carrier, lower(coalesce(c.attribute, 'standard')) AS service_level,
         CASE WHEN o.delivery_date IS NOT NULL THEN 'delivered'
              WHEN lower(trim(o.order_status)) IN ('cancelled', 'returned') THEN 'cancelled' ELSE 'in_transit' END
           AS delivery_status,
         o.ratings AS rating
  FROM o LEFT JOIN m c ON c.map_name = 'carrier' AND c.code = lower(trim(o.carrier))
)
SELECT shipment_id, customer_no, ship_date, delivery_date, carrier, service_level,
       CASE service_level WHEN 'express' THEN 2 WHEN 'standard' THEN 4 WHEN 'economy' THEN 6 END AS promised_days,
       delivery_status, CAST(delivery_date - ship_date AS INTEGER) AS transit_days,
       CAST(delivery_date - ship_date AS INTEGER) >
         CASE service_level WHEN 'express' THEN 2 WHEN 'standard' THEN 4 WHEN 'economy' THEN 6 END AS is_late,
       rating
FROM s
