SELECT f.payment_type_id, p.payment_type_name, count(*) AS trip_count, sum(f.total_amount) AS total_revenue,
       avg(f.total_amount) AS avg_fare, avg(f.tip_amount) AS avg_tip, avg(f.trip_distance) AS avg_distance,
       count(*) FILTER (WHERE f.tip_amount > 0) AS tips_given,
       {{ratio2 count(*) FILTER (WHERE f.tip_amount > 0) * 100 | count(*)}} AS tip_percentage
FROM {{trip_fact}} f
JOIN {{dim_payment}} p ON f.payment_type_id = p.payment_type_id
WHERE f.pickup_date >= DATE '2023-01-01'
GROUP BY ALL
