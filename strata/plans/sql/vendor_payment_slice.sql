SELECT f.pickup_date, f.vendor_id, v.vendor_name, f.payment_type_id, p.payment_type_name,
       count(*) AS trip_count, sum(f.total_amount) AS total_revenue, avg(f.trip_distance) AS avg_distance
FROM {{trip_fact}} f
JOIN {{dim_vendor}} v ON f.vendor_id = v.vendor_id
JOIN {{dim_payment}} p ON f.payment_type_id = p.payment_type_id
WHERE f.pickup_date >= DATE '2023-01-01' AND f.pickup_date < DATE '2026-01-01' AND f.vendor_id = 2
GROUP BY ALL
