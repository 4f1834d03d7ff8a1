WITH members AS (
  SELECT 'vendor' AS dimension, vendor_id AS member_id, vendor_name AS member_name FROM {{dim_vendor}}
  UNION ALL SELECT 'ratecode', ratecode_id, ratecode_name FROM {{dim_ratecode}}
  UNION ALL SELECT 'payment_type', payment_type_id, payment_type_name FROM {{dim_payment}}
  UNION ALL SELECT 'trip_type', trip_type_id, trip_type_name FROM {{dim_trip_type}}
  UNION ALL SELECT 'pickup_location', location_id, zone_name FROM {{dim_location}}
  UNION ALL SELECT 'dropoff_location', location_id, zone_name FROM {{dim_location}}
), uses AS (
  SELECT 'vendor' AS dimension, vendor_id AS member_id FROM {{trip_fact}} UNION ALL SELECT 'ratecode', ratecode_id FROM {{trip_fact}}
  UNION ALL SELECT 'payment_type', payment_type_id FROM {{trip_fact}} UNION ALL SELECT 'trip_type', trip_type_id FROM {{trip_fact}}
  UNION ALL SELECT 'pickup_location', pickup_location_id FROM {{trip_fact}} UNION ALL SELECT 'dropoff_location', dropoff_location_id FROM {{trip_fact}}
), counts AS (SELECT dimension, member_id, count(*) AS n FROM uses GROUP BY ALL)
SELECT coalesce(m.dimension, c.dimension) AS dimension, coalesce(m.member_id, c.member_id) AS member_id, member_name,
       m.member_id IS NOT NULL AS is_member, coalesce(n, 0) AS trip_count
FROM members m FULL JOIN counts c ON m.dimension = c.dimension AND m.member_id = c.member_id
