WITH usable AS (
  SELECT DISTINCT customer_id, metername, reading_timestamp, kwh_reading FROM {{readings_parsed}}
  WHERE customer_id IS NOT NULL AND reading_timestamp IS NOT NULL AND kwh_reading > 0 AND isfinite(kwh_reading)
), plan_of AS (
  SELECT customer_id, CASE WHEN count(DISTINCT plan_id) = 1 THEN min(plan_id) END AS plan_id
  FROM energy_customers WHERE customer_id IS NOT NULL GROUP BY customer_id
), rated AS (
  SELECT customer_id, plan_id, CAST(reading_timestamp AS DATE) AS day, CAST(kwh_reading AS DECIMAL(18,6)) AS kwh,
         (SELECT CAST(p.rate_per_kwh AS DECIMAL(12,8)) FROM {{silver_plans}} p
          WHERE p.plan_id = plan_of.plan_id AND (effective_start_date IS NULL OR effective_start_date <= CAST(reading_timestamp AS DATE))
            AND (effective_end_date IS NULL OR effective_end_date >= CAST(reading_timestamp AS DATE))
          ORDER BY effective_start_date DESC NULLS LAST, rate_per_kwh LIMIT 1) AS rate
  FROM usable JOIN plan_of USING (customer_id)
)
SELECT customer_id, CAST(date_trunc('month', day) AS DATE) AS bill_month, plan_id, CAST(sum(kwh) AS DOUBLE) AS total_kwh,
       CAST(sum(kwh * rate) AS DOUBLE) AS amount_due, count(*) AS reading_count, count(*) - count(rate) AS unrated_count
FROM rated GROUP BY ALL
