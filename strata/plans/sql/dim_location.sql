SELECT CAST(i AS INTEGER) AS location_id, 'Zone ' || i AS zone_name, 'Unknown' AS borough
FROM range(1, 266) r(i)
