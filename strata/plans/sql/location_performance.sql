SELECT location, count(*) AS order_count,
       CAST(round(sum(CAST(total_amount AS DECIMAL(20,6))), 2) AS DOUBLE) AS total_revenue,
       {{avg2 total_amount}} AS avg_order_value,
       sum(quantity) AS total_items_sold,
       count(DISTINCT customer_id) AS unique_customers,
       count(DISTINCT product_name) AS unique_products,
       count(DISTINCT brand) AS unique_brands,
       count(*) FILTER (WHERE order_status = 'delivered') AS delivered_orders,
       count(*) FILTER (WHERE order_status = 'pending') AS pending_orders,
       {{ratio2 count(*) FILTER (WHERE order_status = 'delivered') * 100 | count(*)}} AS delivery_rate_pct
FROM {{silver_orders}}
GROUP BY location
