SELECT product_id, product_name, brand, category, base_price, count(*) AS order_count,
       sum(quantity) AS total_quantity_sold,
       CAST(round(sum(CAST(total_amount AS DECIMAL(20,6))), 2) AS DOUBLE) AS total_revenue,
       {{avg2 unit_price}} AS avg_unit_price,
       CAST(round(CAST(min(unit_price) AS DECIMAL(20,6)), 2) AS DOUBLE) AS min_unit_price,
       CAST(round(CAST(max(unit_price) AS DECIMAL(20,6)), 2) AS DOUBLE) AS max_unit_price,
       count(DISTINCT customer_id) AS unique_customers,
       count(DISTINCT location) AS locations_sold,
       round(avg(CAST(discount_pct AS DECIMAL(20,6)) * 100), 2) AS avg_discount_pct,
       CAST(round(sum(CAST(discount_amount AS DECIMAL(20,6))), 2) AS DOUBLE) AS total_discount_amount,
       {{ratio2 sum(CAST(total_amount AS DECIMAL(20,6))) | sum(quantity)}} AS revenue_per_unit
FROM {{silver_orders}}
GROUP BY product_id, product_name, brand, category, base_price
