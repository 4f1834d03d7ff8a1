SELECT f.pickup_date, count(*) AS n, sum(f.total_amount) AS rev, avg(f.total_amount) AS fare
FROM {{trip_fact}} f JOIN {{dim_vendor}} v ON f.vendor_id = v.vendor_id
WHERE f.pickup_date >= DATE '2023-01-01' AND f.pickup_date < DATE '2026-01-01'
GROUP BY f.pickup_date
