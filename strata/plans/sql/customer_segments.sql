SELECT customer_segment, count(*) AS customer_count,
       {{avg2 total_spent}} AS avg_spent,
       {{avg2 order_count}} AS avg_orders,
       {{avg2 avg_order_value}} AS avg_order_value,
       CAST(round(sum(CAST(total_spent AS DECIMAL(20,6))), 2) AS DOUBLE) AS total_revenue,
       round(CAST(sum(CAST(total_spent AS DECIMAL(20,6))) AS DOUBLE) * 100
             / (SELECT CAST(sum(CAST(total_spent AS DECIMAL(20,6))) AS DOUBLE) FROM {{customer_insights}}), 2)
         AS revenue_contribution_pct
FROM {{customer_insights}}
GROUP BY customer_segment
