SELECT customer_id, customer_name, location, total_spent, order_count,
       CAST(len(brands_purchased) AS INTEGER) AS brands_count,
       CAST(len(categories_purchased) AS INTEGER) AS categories_count
FROM {{customer_insights}}
WHERE customer_segment = 'High Value'
