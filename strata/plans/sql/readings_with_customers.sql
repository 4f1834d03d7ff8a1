SELECT c.customer_id, c.first_name, c.last_name, c.email, c.city, c.state,
       p.plan_id, p.plan_name, p.rate_per_kwh, p.effective_start_date, p.effective_end_date,
       r.metername, r.kwh_reading, r.reading_timestamp
FROM {{readings_parsed}} r
JOIN {{silver_customers}} c ON r.customer_id = c.customer_id
LEFT JOIN {{silver_plans}} p ON c.plan_id = p.plan_id
