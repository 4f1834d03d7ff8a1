SELECT CASE WHEN d.is_weekend = 1 THEN 'Weekend' ELSE 'Weekday' END AS day_type, count(*) AS trip_count,
       sum(f.total_amount) AS total_revenue, avg(f.total_amount) AS avg_fare, avg(f.trip_distance) AS avg_distance,
       avg(f.trip_duration_minutes) AS avg_duration, avg(f.tip_amount) AS avg_tip
FROM {{trip_fact}} f
JOIN {{dim_date}} d ON f.pickup_date = d.date
WHERE f.pickup_date >= DATE '2023-01-01' AND f.pickup_date < DATE '2026-01-01'
GROUP BY 1
