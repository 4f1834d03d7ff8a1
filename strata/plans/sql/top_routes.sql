SELECT CAST(row_number() OVER (ORDER BY trip_count DESC, pickup_zone, dropoff_zone, pickup_borough,
                               dropoff_borough) AS INTEGER) AS rank, *
FROM (
  SELECT pu.zone_name AS pickup_zone, pu.borough AS pickup_borough, dl.zone_name AS dropoff_zone,
         dl.borough AS dropoff_borough, count(*) AS trip_count, sum(f.total_amount) AS total_revenue,
         avg(f.trip_distance) AS avg_distance, avg(f.trip_duration_minutes) AS avg_duration,
         avg(f.total_amount) AS avg_fare
  FROM {{trip_fact}} f
  JOIN {{dim_location}} pu ON f.pickup_location_id = pu.location_id
  JOIN {{dim_location}} dl ON f.dropoff_location_id = dl.location_id
  WHERE f.pickup_date >= DATE '2023-01-01' AND f.pickup_location_id <> f.dropoff_location_id
  GROUP BY ALL
  HAVING count(*) >= 10) s
ORDER BY rank
LIMIT 50
