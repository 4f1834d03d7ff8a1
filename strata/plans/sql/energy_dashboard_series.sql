SELECT 'avg_kwh_by_state' AS series, state AS label, avg(avg_kwh_per_reading_daily) AS value
FROM {{daily_customer_usage}} GROUP BY state
UNION ALL
SELECT 'customer_days_by_plan', plan_name, CAST(count(customer_id) AS DOUBLE)
FROM {{daily_customer_usage}} GROUP BY plan_name
