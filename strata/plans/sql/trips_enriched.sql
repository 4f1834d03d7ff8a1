SELECT f.vendor_id, v.vendor_name, f.ratecode_id, r.ratecode_name, f.payment_type_id, p.payment_type_name,
       f.trip_type_id, t.trip_type_name, f.pickup_datetime, f.pickup_date, d.day_name, d.is_weekend,
       f.pickup_location_id, pu.zone_name AS pickup_zone, pu.borough AS pickup_borough,
       f.dropoff_location_id, dl.zone_name AS dropoff_zone, dl.borough AS dropoff_borough,
       f.trip_distance, f.trip_duration_minutes, f.total_amount, f.tip_amount
FROM {{trip_fact}} f
LEFT JOIN {{dim_vendor}} v ON f.vendor_id = v.vendor_id
LEFT JOIN {{dim_ratecode}} r ON f.ratecode_id = r.ratecode_id
LEFT JOIN {{dim_payment}} p ON f.payment_type_id = p.payment_type_id
LEFT JOIN {{dim_trip_type}} t ON f.trip_type_id = t.trip_type_id
LEFT JOIN {{dim_date}} d ON f.pickup_date = d.date
LEFT JOIN {{dim_location}} pu ON f.pickup_location_id = pu.location_id
LEFT JOIN {{dim_location}} dl ON f.dropoff_location_id = dl.location_id
