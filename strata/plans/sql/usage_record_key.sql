SELECT CASE WHEN reading_date IS NOT NULL THEN customer_id || '_' || strftime(reading_date, '%Y%m%d') END AS record_id,
       customer_id, reading_date
FROM {{daily_customer_usage}}
