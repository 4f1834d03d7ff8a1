SELECT * FROM (VALUES (1, 'Street-hail'), (2, 'Dispatch')) AS t(trip_type_id, trip_type_name)
