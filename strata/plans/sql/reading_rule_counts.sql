SELECT 'silver_customers' AS dataset, 'valid_customer_id' AS rule, count(*) AS input_rows,
       count(*) FILTER (WHERE NOT coalesce(customer_id IS NOT NULL, false)) AS failed_rows
FROM energy_customers
UNION ALL
SELECT 'silver_customers', 'valid_email', count(*),
       count(*) FILTER (WHERE NOT coalesce(email LIKE '%@%.%', false))
FROM energy_customers
UNION ALL
SELECT 'silver_plans', 'valid_plan_id', count(*),
       count(*) FILTER (WHERE NOT coalesce(plan_id IS NOT NULL, false))
FROM tariff_plans
UNION ALL
SELECT 'silver_plans', 'valid_rate', count(*),
       count(*) FILTER (WHERE NOT coalesce(rate_per_kwh > 0, false))
FROM tariff_plans
UNION ALL
SELECT 'enriched_readings', 'positive_kwh', count(*),
       count(*) FILTER (WHERE NOT coalesce(kwh_reading > 0, false))
FROM {{readings_with_customers}}
