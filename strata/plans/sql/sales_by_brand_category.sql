SELECT brand, category, count(*) AS order_count, sum(quantity) AS total_quantity,
       CAST(round(sum(CAST(total_amount AS DECIMAL(20,6))), 2) AS DOUBLE) AS total_revenue,
       {{avg2 total_amount}} AS avg_order_value,
       CAST(round(CAST(min(total_amount) AS DECIMAL(20,6)), 2) AS DOUBLE) AS min_order_value,
       CAST(round(CAST(max(total_amount) AS DECIMAL(20,6)), 2) AS DOUBLE) AS max_order_value,
       count(DISTINCT customer_id) AS unique_customers,
       CAST(round(sum(CAST(discount_amount AS DECIMAL(20,6))), 2) AS DOUBLE) AS total_discounts
FROM {{silver_orders}}
GROUP BY brand, category
