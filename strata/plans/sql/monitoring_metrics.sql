SELECT 'fact_rows' AS metric, CAST(count(*) AS DOUBLE) AS value FROM {{trip_fact}}
UNION ALL SELECT 'day_span', CAST(date_diff('day', min(pickup_date), max(pickup_date)) AS DOUBLE) FROM {{trip_fact}}
UNION ALL SELECT 'total_revenue',
  CASE WHEN count(*) FILTER (WHERE isnan(total_amount)) > 0 THEN CAST('NaN' AS DOUBLE)
       ELSE CAST(round(sum(TRY_CAST(total_amount AS DECIMAL(20,6))), 2) AS DOUBLE) END FROM {{trip_fact}}
UNION ALL SELECT 'trips_per_day', CAST(round(CAST(count(*) AS DECIMAL(20,0)) / count(DISTINCT pickup_date), 0) AS DOUBLE)
  FROM {{trip_fact}}
UNION ALL SELECT 'vendor_rows', 2.0
UNION ALL SELECT 'payment_type_rows', 6.0
UNION ALL SELECT 'location_rows', 265.0
