SELECT f.pickup_date, d.year, d.month, d.day_name, d.is_weekend, f.vendor_id, v.vendor_name,
       count(*) AS trip_count, sum(f.total_amount) AS total_revenue, avg(f.total_amount) AS avg_fare,
       sum(f.trip_distance) AS total_distance, avg(f.trip_distance) AS avg_distance,
       avg(f.trip_duration_minutes) AS avg_duration_minutes, sum(f.tip_amount) AS total_tips
FROM {{trip_fact}} f
JOIN {{dim_vendor}} v ON f.vendor_id = v.vendor_id
JOIN {{dim_date}} d ON f.pickup_date = d.date
GROUP BY ALL
