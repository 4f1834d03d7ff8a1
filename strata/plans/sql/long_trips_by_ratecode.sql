SELECT f.ratecode_id, r.ratecode_name, count(*) AS trip_count, avg(f.trip_distance) AS avg_distance
FROM {{trip_fact}} f
JOIN {{dim_ratecode}} r ON f.ratecode_id = r.ratecode_id
WHERE f.trip_distance > 10
GROUP BY ALL
