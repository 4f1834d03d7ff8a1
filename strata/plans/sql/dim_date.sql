SELECT CAST(d AS DATE) AS date, year(d) AS year, month(d) AS month, dayname(d) AS day_name,
       CASE WHEN isodow(d) >= 6 THEN 1 ELSE 0 END AS is_weekend
FROM range(DATE '2023-01-01', DATE '2026-01-01', INTERVAL 1 DAY) r(d)
