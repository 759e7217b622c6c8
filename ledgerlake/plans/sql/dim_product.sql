-- products from sales lines and shop orders with category and price band
WITH s AS (SELECT trim(product_id) AS product_code, max(net_price) AS max_unit_price FROM sales_snapshot
           WHERE trim(product_id) IS NOT NULL GROUP BY 1),
o AS (SELECT trim(product_id) AS product_code, max(trim(product_category)) AS category FROM shop_orders
      WHERE trim(product_id) IS NOT NULL GROUP BY 1)
SELECT coalesce(s.product_code, o.product_code) AS product_code, md5(coalesce(s.product_code, o.product_code)) AS product_key,
       o.category, s.max_unit_price,
       CASE WHEN s.max_unit_price IS NULL THEN 'unknown' WHEN s.max_unit_price < 100000 THEN 'low'
            WHEN s.max_unit_price < 1000000 THEN 'mid' ELSE 'high' END AS price_band
FROM s FULL OUTER JOIN o ON s.product_code = o.product_code
