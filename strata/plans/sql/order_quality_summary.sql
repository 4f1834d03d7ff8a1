SELECT count(*) AS total_orders,
       count(*) FILTER (WHERE has_product_info) AS complete_orders,
       count(*) - count(*) FILTER (WHERE has_product_info) AS incomplete_orders,
       {{avg2 data_quality_score}} AS avg_quality_score,
       CASE WHEN count(*) = 0 THEN 0.0
            ELSE {{ratio2 count(*) FILTER (WHERE has_product_info) * 100 | count(*)}} END AS success_rate_pct
FROM {{silver_orders}}
