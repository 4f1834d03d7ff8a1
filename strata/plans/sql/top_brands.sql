SELECT brand, CAST(sum(CAST(total_revenue AS DECIMAL(20,6))) AS DOUBLE) AS total_revenue,
       sum(order_count) AS total_orders, sum(unique_customers) AS total_customers,
       {{ratio2 sum(CAST(total_revenue AS DECIMAL(20,6))) | sum(order_count)}}
         AS avg_order_value
FROM {{sales_by_brand_category}}
GROUP BY brand
