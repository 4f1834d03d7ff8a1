SELECT b.brand, b.category, l.location, b.total_revenue AS brand_revenue, l.total_revenue AS location_revenue,
       CASE WHEN l.total_revenue <> 0 THEN round(b.total_revenue * 100 / l.total_revenue, 2) END
         AS revenue_share_pct
FROM {{sales_by_brand_category}} b, {{location_performance}} l
WHERE b.total_revenue > 1000
