SELECT location, total_revenue, order_count,
       CAST(rank() OVER (ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank,
       {{ratio2 total_revenue | order_count}} AS avg_order_value,
       delivery_rate_pct
FROM {{location_performance}}
