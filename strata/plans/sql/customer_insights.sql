SELECT customer_id, customer_name, location, count(*) AS order_count,
       CAST(round(sum(CAST(total_amount AS DECIMAL(20,6))), 2) AS DOUBLE) AS total_spent,
       {{avg2 total_amount}} AS avg_order_value,
       sum(quantity) AS total_items,
       min(order_timestamp) AS first_order_date, max(order_timestamp) AS last_order_date,
       CAST(date_diff('day', CAST(min(order_timestamp) AS DATE), CAST(max(order_timestamp) AS DATE)) AS INTEGER)
         AS days_as_customer,
       count(DISTINCT product_name) AS unique_products,
       count(DISTINCT brand) AS unique_brands,
       count(DISTINCT category) AS unique_categories,
       round(avg(CAST(coalesce(discount_pct, 0) AS DECIMAL(20,6))) * 100, 2) AS avg_discount_pct,
       coalesce(list_sort(list(DISTINCT brand) FILTER (WHERE brand IS NOT NULL)), CAST([] AS VARCHAR[])) AS brands_purchased,
       coalesce(list_sort(list(DISTINCT category) FILTER (WHERE category IS NOT NULL)), CAST([] AS VARCHAR[])) AS categories_purchased,
       CASE WHEN sum(CAST(total_amount AS DECIMAL(20,6))) >= 5000 THEN 'High Value'
            WHEN sum(CAST(total_amount AS DECIMAL(20,6))) >= 2000 THEN 'Medium Value'
            ELSE 'Low Value' END AS customer_segment
FROM {{silver_orders}}
WHERE customer_id IS NOT NULL AND order_timestamp IS NOT NULL
GROUP BY customer_id, customer_name, location
