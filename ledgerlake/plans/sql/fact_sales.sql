-- monthly totals per site and product
SELECT month_date, site, product_code, sum(qty) AS total_qty, sum(revenue) AS total_revenue, sum(cost) AS total_cost,
       sum(gross_profit) AS total_profit, count(*) AS line_count
FROM {{stg_sales_lines}} l
GROUP BY month_date, site, product_code
