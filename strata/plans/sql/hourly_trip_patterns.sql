SELECT CAST(hour(f.pickup_datetime) AS INTEGER) AS pickup_hour, d.day_name, count(*) AS trip_count,
       avg(f.total_amount) AS avg_fare, avg(f.trip_distance) AS avg_distance,
       quantile_cont(f.total_amount, 0.5) AS median_fare
FROM {{trip_fact}} f
JOIN {{dim_date}} d ON f.pickup_date = d.date
WHERE f.pickup_date >= DATE '2023-01-01' AND f.pickup_date < DATE '2026-01-01'
GROUP BY ALL
