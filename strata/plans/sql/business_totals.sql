SELECT sum(order_count) AS total_orders,
       CAST(sum(CAST(total_revenue AS DECIMAL(20,6))) AS DOUBLE) AS total_revenue,
       sum(unique_customers) AS total_customers,
       CAST(sum(CAST(total_discounts AS DECIMAL(20,6))) AS DOUBLE) AS total_discounts,
       avg(avg_order_value) AS avg_order_value
FROM {{sales_by_brand_category}}
