SELECT pickup_date, vendor_id, payment_type_id, count(*) AS trip_count, sum(total_amount) AS total_revenue
FROM {{trip_fact}}
GROUP BY ALL
