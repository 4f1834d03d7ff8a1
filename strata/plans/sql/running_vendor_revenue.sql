SELECT vendor_id, vendor_name, pickup_date, daily_trips, daily_revenue,
       sum(daily_revenue) OVER (PARTITION BY vendor_id ORDER BY pickup_date
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_revenue,
       avg(daily_revenue) OVER (PARTITION BY vendor_id ORDER BY pickup_date
                                ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS moving_avg_revenue_7
FROM (
  SELECT f.vendor_id, v.vendor_name, f.pickup_date, count(*) AS daily_trips, sum(f.total_amount) AS daily_revenue
  FROM {{trip_fact}} f
  JOIN {{dim_vendor}} v ON f.vendor_id = v.vendor_id
  WHERE f.pickup_date >= DATE '2023-01-01' AND f.pickup_date < DATE '2026-01-01'
  GROUP BY ALL) s
