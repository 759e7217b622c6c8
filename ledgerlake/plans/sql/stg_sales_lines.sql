-- clean sales lines with channel mapping and line totals
WITH m AS (
  SELECT code, target_code FROM (
    SELECT lower(trim(source_code)) AS code, target_code,
           row_number() OVER (PARTITION BY lower(trim(source_code)) ORDER BY target_code, attribute NULLS FIRST) AS rn
    FROM code_maps WHERE trim(map_name) = 'channel' AND target_code IS NOT NULL AND source_code IS NOT NULL
  ) WHERE rn = 1
), s AS (
  SELECT md5(concat_ws('-', coalesce(CAST(month AS VARCHAR), '_null_'), coalesce(CAST(site AS VARCHAR), '_null_'),
                       coalesce(CAST(branch_id AS VARCHAR), '_null_'), coalesce(customer_id, '_null_'),
                       coalesce(product_id, '_null_'), coalesce(CAST(week AS VARCHAR), '_null_'))) AS line_key,
         CAST(strptime(CAST(month AS VARCHAR), '%Y%m') AS DATE) AS month_date,
         site, branch_id, trim(customer_id) AS customer_code, trim(product_id) AS product_code,
         coalesce(m.target_code, 'UNKNOWN') AS channel,
         CASE WHEN sold_quantity < 0 THEN 0 ELSE sold_quantity END AS qty,
         CASE WHEN net_price < 0 THEN 0 ELSE net_price END AS unit_price,
         CASE WHEN cost_price < 0 THEN 0 ELSE cost_price END AS unit_cost
  FROM sales_snapshot LEFT JOIN m ON lower(trim(sales_snapshot.channel_id)) = m.code
)
SELECT *, CAST(qty AS DOUBLE) * unit_price AS revenue, CAST(qty AS DOUBLE) * unit_cost AS cost,
       CAST(qty AS DOUBLE) * unit_price - CAST(qty AS DOUBLE) * unit_cost AS gross_profit
FROM s
