SELECT f.vendor_id, v.vendor_name, count(*) AS trip_count, sum(f.total_amount) AS total_revenue
FROM {{trip_fact}} f
JOIN {{dim_vendor}} v ON f.vendor_id = v.vendor_id
WHERE f.pickup_date > DATE '2022-12-31'
GROUP BY ALL
