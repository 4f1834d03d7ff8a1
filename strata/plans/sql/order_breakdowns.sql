SELECT breakdown, group_value, count(*) AS order_count,
       CAST(round(sum(CAST(total_amount AS DECIMAL(20,6))), 2) AS DOUBLE) AS revenue,
       sum(quantity) AS quantity
FROM (
  SELECT 'brand' AS breakdown, brand AS group_value, total_amount, quantity FROM {{silver_orders}}
  UNION ALL SELECT 'category', category, total_amount, quantity FROM {{silver_orders}}
  UNION ALL SELECT 'hour', CAST(order_hour AS VARCHAR), total_amount, quantity FROM {{silver_orders}}
  UNION ALL SELECT 'location', location, total_amount, quantity FROM {{silver_orders}}
) t
GROUP BY breakdown, group_value
