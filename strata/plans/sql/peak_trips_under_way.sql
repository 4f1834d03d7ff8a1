WITH trips AS (SELECT DISTINCT * FROM {{trip_fact}} WHERE pickup_datetime < dropoff_datetime),
moments AS (
  SELECT pickup_date, vendor_id, pickup_datetime, count(*) AS started FROM trips GROUP BY ALL
), levels AS (
  SELECT m.pickup_date, m.vendor_id, m.pickup_datetime, any_value(m.started) AS started, count(*) AS level
  FROM moments m JOIN trips t ON coalesce(m.vendor_id, -1) = coalesce(t.vendor_id, -1)
   AND t.pickup_datetime <= m.pickup_datetime AND t.dropoff_datetime > m.pickup_datetime
  GROUP BY ALL
)
SELECT pickup_date, vendor_id, CAST(sum(started) AS BIGINT) AS trip_count, max(level) AS peak_trips,
       arg_min(pickup_datetime, (-level, pickup_datetime)) AS peak_at
FROM levels GROUP BY pickup_date, vendor_id
