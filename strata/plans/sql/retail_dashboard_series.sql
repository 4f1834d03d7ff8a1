SELECT 'revenue_by_category' AS series, category AS label, CAST(total_revenue AS DOUBLE) AS value
FROM {{category_summary}}
UNION ALL SELECT 'items_by_category', category, CAST(total_items AS DOUBLE) FROM {{category_summary}}
UNION ALL SELECT 'orders_by_location', location, CAST(order_count AS DOUBLE) FROM {{location_performance}}
UNION ALL SELECT 'revenue_by_location', location, CAST(total_revenue AS DOUBLE) FROM {{location_performance}}
UNION ALL SELECT 'items_by_location', location, CAST(total_items_sold AS DOUBLE) FROM {{location_performance}}
