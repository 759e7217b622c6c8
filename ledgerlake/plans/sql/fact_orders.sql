-- order-line fact from clean sales lines (line measures recomputed from the snapshot rows);
-- margin: the quotient's decimal text rounded half away from zero
WITH m AS (SELECT code, target_code FROM {{load_code_maps}} x WHERE map_name = 'channel'),
s AS (
  SELECT md5(concat_ws('-', coalesce(CAST(month AS VARCHAR), '_null_'), coalesce(CAST(site AS VARCHAR), '_null_'),
                       coalesce(CAST(branch_id AS VARCHAR), '_null_'), coalesce(customer_id, '_null_'),
                       coalesce(product_id, '_null_'), coalesce(CAST(week AS VARCHAR), '_null_'))) AS line_key,
         CAST(strptime(CAST(month AS VARCHAR), '%Y%m') AS DATE) AS month_date,
         try_cast(split_part(trim(customer_id), '.', 1) AS BIGINT) AS customer_no, trim(product_id) AS product_code,
         coalesce(m.target_code, 'UNKNOWN') AS channel,
         CASE WHEN sold_quantity < 0 THEN 0 ELSE sold_quantity END AS qty,
         CAST(CASE WHEN sold_quantity < 0 THEN 0 ELSE sold_quantity END AS DOUBLE)
           * CASE WHEN net_price < 0 THEN 0 ELSE net_price END AS revenue,
         CAST(CASE WHEN sold_quantity < 0 THEN 0 ELSE sold_quantity END AS DOUBLE)
           * CASE WHEN cost_price < 0 THEN 0 ELSE cost_price END AS cost,
         sold_quantity < 0 AS is_return
  FROM sales_snapshot LEFT JOIN m ON lower(trim(sales_snapshot.channel_id)) = m.code
)
SELECT line_key, CAST(strftime(month_date, '%Y%m%d') AS INTEGER) AS date_key,
       md5(coalesce(CAST(customer_no AS VARCHAR), 'UNKNOWN')) AS customer_key, md5(product_code) AS product_key, channel,
       qty, revenue, cost, revenue - cost AS gross_profit,
       CASE WHEN revenue <> 0
            THEN CAST(round(CAST(CAST(100.0 * (revenue - cost) / revenue AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE) END
         AS margin_pct, is_return
FROM s
