WITH usable AS (
  SELECT DISTINCT customer_id, metername, reading_timestamp, kwh_reading FROM {{readings_parsed}}
  WHERE customer_id IS NOT NULL AND reading_timestamp IS NOT NULL AND kwh_reading > 0 AND isfinite(kwh_reading)
), own AS (
  SELECT customer_id, CASE WHEN count(DISTINCT plan_id) = 1 THEN min(plan_id) END AS own_plan
  FROM energy_customers WHERE customer_id IS NOT NULL GROUP BY customer_id
), usage AS (
  SELECT customer_id, CAST(reading_timestamp AS DATE) AS day, sum(CAST(kwh_reading AS DECIMAL(18,6))) AS kwh, count(*) AS readings
  FROM usable GROUP BY ALL
), offers AS (
  SELECT day, plan_id, (SELECT CAST(p.rate_per_kwh AS DECIMAL(12,8)) FROM {{silver_plans}} p
          WHERE p.plan_id = ids.plan_id AND (effective_start_date IS NULL OR effective_start_date <= day)
            AND (effective_end_date IS NULL OR effective_end_date >= day)
          ORDER BY effective_start_date DESC NULLS LAST, rate_per_kwh LIMIT 1) AS rate
  FROM (SELECT DISTINCT day FROM usage) d, (SELECT DISTINCT plan_id FROM {{silver_plans}}) ids
), costs AS (
  SELECT customer_id, plan_id, coalesce(plan_id = own_plan, false) AS is_own_plan, CAST(sum(kwh) AS DOUBLE) AS total_kwh,
         CAST(coalesce(sum(readings) FILTER (rate IS NULL), 0) AS BIGINT) AS unrated_count,
         CASE WHEN count(rate) = count(*) THEN sum(CAST(kwh AS DOUBLE) * CAST(rate AS DOUBLE)) END AS cost
  FROM usage JOIN own USING (customer_id) JOIN offers USING (day) GROUP BY customer_id, plan_id, own_plan
)
SELECT *, cost / max(cost) FILTER (is_own_plan) OVER (PARTITION BY customer_id) AS cost_ratio FROM costs
