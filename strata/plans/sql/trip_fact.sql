SELECT VendorID AS vendor_id, RatecodeID AS ratecode_id, PULocationID AS pickup_location_id,
       DOLocationID AS dropoff_location_id, payment_type AS payment_type_id, trip_type AS trip_type_id,
       pickup_datetime, dropoff_datetime, CAST(pickup_datetime AS DATE) AS pickup_date,
       CAST(epoch(dropoff_datetime) - epoch(pickup_datetime) AS DOUBLE) / 60.0 AS trip_duration_minutes,
       passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee,
       improvement_surcharge, total_amount, congestion_surcharge, store_and_fwd_flag, source_file
FROM (
  SELECT *,
    coalesce(
      CASE WHEN regexp_full_match(lpep_pickup_datetime, '\d{1,2}/\d{1,2}/\d{2} \d{1,2}:\d{2}')
           THEN TRY_STRPTIME(lpep_pickup_datetime, '%m/%d/%y %H:%M') END,
      CASE WHEN regexp_full_match(lpep_pickup_datetime, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} (AM|PM)')
           THEN TRY_STRPTIME(lpep_pickup_datetime, '%m/%d/%Y %I:%M:%S %p') END) AS pickup_datetime,
    coalesce(
      CASE WHEN regexp_full_match(lpep_dropoff_datetime, '\d{1,2}/\d{1,2}/\d{2} \d{1,2}:\d{2}')
           THEN TRY_STRPTIME(lpep_dropoff_datetime, '%m/%d/%y %H:%M') END,
      CASE WHEN regexp_full_match(lpep_dropoff_datetime, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} (AM|PM)')
           THEN TRY_STRPTIME(lpep_dropoff_datetime, '%m/%d/%Y %I:%M:%S %p') END) AS dropoff_datetime
  FROM trip_records) t
