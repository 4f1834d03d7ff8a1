SELECT f.trip_type_id, t.trip_type_name, f.vendor_id, v.vendor_name, count(*) AS trip_count,
       sum(f.total_amount) AS total_revenue, avg(f.trip_distance) AS avg_distance,
       avg(f.trip_duration_minutes) AS avg_duration,
       quantile_cont(f.total_amount, 0.5) AS median_fare, quantile_cont(f.trip_distance, 0.5) AS median_distance
FROM {{trip_fact}} f
JOIN {{dim_trip_type}} t ON f.trip_type_id = t.trip_type_id
JOIN {{dim_vendor}} v ON f.vendor_id = v.vendor_id
WHERE f.pickup_date >= DATE '2023-01-01'
GROUP BY ALL
