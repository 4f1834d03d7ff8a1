SELECT customer_id, first_name, last_name, email, address, city, state, zip_code, plan_id
FROM energy_customers
WHERE customer_id IS NOT NULL AND email LIKE '%@%.%'
