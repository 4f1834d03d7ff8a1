SELECT category, CAST(sum(CAST(total_revenue AS DECIMAL(20,6))) AS DOUBLE) AS total_revenue,
       sum(order_count) AS total_orders, sum(total_quantity) AS total_items,
       sum(unique_customers) AS total_customers,
       {{avg2 avg_order_value}} AS avg_order_value
FROM {{sales_by_brand_category}}
GROUP BY category
