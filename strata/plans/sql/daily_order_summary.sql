SELECT CAST(order_timestamp AS DATE) AS day, location, category, count(*) AS order_count,
       CAST(round(sum(CAST(total_amount AS DECIMAL(20,6))), 2) AS DOUBLE) AS daily_revenue,
       {{avg2 total_amount}} AS avg_order_value,
       sum(quantity) AS items_sold,
       count(DISTINCT customer_id) AS unique_customers,
       count(DISTINCT product_name) AS unique_products,
       CAST(round(CAST(max(total_amount) AS DECIMAL(20,6)), 2) AS DOUBLE) AS highest_order,
       CAST(round(CAST(min(total_amount) AS DECIMAL(20,6)), 2) AS DOUBLE) AS lowest_order
FROM {{silver_orders}}
WHERE order_timestamp IS NOT NULL
GROUP BY CAST(order_timestamp AS DATE), location, category
