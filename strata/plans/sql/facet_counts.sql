SELECT brand AS facet_value, count(*) FILTER (WHERE category = 'Electronics') AS row_count
FROM {{silver_orders}}
GROUP BY brand
