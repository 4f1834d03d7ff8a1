SELECT customer_id, kwh_reading, metername, raw_source, "timestamp", source_file,
       CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?')
            THEN TRY_CAST(regexp_replace(replace("timestamp", 'T', ' '), 'Z$', '') AS TIMESTAMP) END
         AS reading_timestamp
FROM meter_readings
