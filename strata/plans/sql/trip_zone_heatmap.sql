SELECT pickup_location_id, CASE WHEN pickup_location_id BETWEEN 1 AND 265 THEN 'Zone ' || pickup_location_id END AS pickup_zone,
       hour(pickup_datetime) AS pickup_hour, count(*) AS trip_count, sum(total_amount) AS total_revenue
FROM {{trip_fact}} GROUP BY ALL
