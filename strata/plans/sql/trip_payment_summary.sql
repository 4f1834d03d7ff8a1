SELECT f.pickup_date, f.payment_type_id, p.payment_type_name, count(*) AS trip_count,
       sum(f.total_amount) AS total_revenue, avg(f.total_amount) AS avg_fare, sum(f.tip_amount) AS total_tips,
       avg(f.tip_amount) AS avg_tip, count(*) FILTER (WHERE f.tip_amount > 0) AS trips_with_tip
FROM {{trip_fact}} f
JOIN {{dim_payment}} p ON f.payment_type_id = p.payment_type_id
JOIN {{dim_date}} d ON f.pickup_date = d.date
GROUP BY ALL
