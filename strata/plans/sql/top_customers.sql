SELECT CAST(row_number() OVER (ORDER BY spend DESC, customer_id, customer_name NULLS LAST, location NULLS LAST)
            AS INTEGER) AS rank,
       customer_id, customer_name, location, order_count,
       CAST(round(spend, 2) AS DOUBLE) AS total_spent, avg_order_value
FROM (
  SELECT customer_id, customer_name, location, count(*) AS order_count,
         sum(CAST(total_amount AS DECIMAL(20,6))) AS spend,
         {{avg2 total_amount}} AS avg_order_value
  FROM {{silver_orders}} WHERE customer_id IS NOT NULL
  GROUP BY customer_id, customer_name, location) t
ORDER BY rank
LIMIT 20
