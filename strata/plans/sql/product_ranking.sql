SELECT product_id, product_name, brand, category, base_price, total_revenue, total_quantity_sold,
       CAST(rank() OVER (ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank,
       CAST(rank() OVER (ORDER BY total_quantity_sold DESC NULLS LAST) AS INTEGER) AS quantity_rank,
       {{ratio2 total_revenue | total_quantity_sold}} AS revenue_per_unit
FROM {{product_performance}}
