SELECT CAST(row_number() OVER (ORDER BY pickup_date, total_revenue DESC NULLS LAST, vendor_id, payment_type_id,
                               trip_type_id) AS INTEGER) AS rank,
       pickup_date, vendor_id, vendor_name, payment_type_name, trip_type_name, trip_count, total_revenue,
       avg_distance
FROM (
  SELECT f.pickup_date, f.vendor_id, f.payment_type_id, f.trip_type_id, v.vendor_name, p.payment_type_name,
         t.trip_type_name, count(*) AS trip_count, sum(f.total_amount) AS total_revenue,
         avg(f.trip_distance) AS avg_distance
  FROM {{trip_fact}} f
  JOIN {{dim_vendor}} v ON f.vendor_id = v.vendor_id
  JOIN {{dim_payment}} p ON f.payment_type_id = p.payment_type_id
  JOIN {{dim_trip_type}} t ON f.trip_type_id = t.trip_type_id
  WHERE f.pickup_date >= DATE '2023-01-01'
  GROUP BY ALL) s
ORDER BY rank
LIMIT 20
