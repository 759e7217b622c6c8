-- snapshot lines with NULL or negative measures set to 0 and line totals
WITH s AS (
  SELECT month, week, site, branch_id, upper(trim(channel_id)) AS channel_id, trim(customer_id) AS customer_id,
         trim(product_id) AS product_id, snapshot_date,
         CASE WHEN sold_quantity IS NULL OR sold_quantity < 0 THEN 0 ELSE sold_quantity END AS sold_quantity,
         CASE WHEN cost_price IS NULL OR cost_price < 0 THEN 0 ELSE cost_price END AS cost_price,
         CASE WHEN net_price IS NULL OR net_price < 0 THEN 0 ELSE net_price END AS net_price
  FROM sales_snapshot
)
SELECT *, sold_quantity * cost_price AS total_cost, sold_quantity * net_price AS total_revenue,
       sold_quantity * net_price - sold_quantity * cost_price AS gross_profit
FROM s
