SELECT 'total_trips' AS metric, CAST(sum(n) AS DOUBLE) AS value, CAST(NULL AS VARCHAR) AS breakdown FROM {{trip_daily_counts}}
UNION ALL SELECT 'total_revenue', sum(rev), NULL FROM {{trip_daily_counts}}
UNION ALL SELECT 'avg_daily_trips', avg(n), NULL FROM {{trip_daily_counts}}
UNION ALL SELECT 'avg_daily_fare', avg(fare), NULL FROM {{trip_daily_counts}}
UNION ALL
SELECT 'trips_by_vendor', CAST(count(*) AS DOUBLE), v.vendor_name
FROM {{trip_fact}} f JOIN {{dim_vendor}} v ON f.vendor_id = v.vendor_id
WHERE f.pickup_date >= DATE '2023-01-01' AND f.pickup_date < DATE '2026-01-01'
GROUP BY v.vendor_name
