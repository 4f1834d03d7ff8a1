SELECT max(pickup_datetime) AS latest_pickup, count(*) FILTER (WHERE pickup_datetime IS NULL) AS unparsed_rows
FROM {{trip_fact}}
