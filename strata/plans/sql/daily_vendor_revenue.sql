SELECT f.pickup_date AS date, d.day_name, v.vendor_name, count(*) AS trip_count,
       sum(f.total_amount) AS daily_revenue, avg(f.trip_distance) AS avg_distance,
       avg(f.trip_duration_minutes) AS avg_duration
FROM {{trip_fact}} f
JOIN {{dim_vendor}} v ON f.vendor_id = v.vendor_id
JOIN {{dim_date}} d ON f.pickup_date = d.date
WHERE f.pickup_date >= DATE '2023-01-01' AND f.pickup_date < DATE '2026-01-01'
GROUP BY ALL
