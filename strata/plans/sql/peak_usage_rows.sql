SELECT * FROM {{daily_customer_usage}}
WHERE total_kwh_daily = (SELECT max(total_kwh_daily) FROM {{daily_customer_usage}})
