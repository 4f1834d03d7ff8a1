SELECT plan_id, plan_name, rate_per_kwh, CAST(reading_timestamp AS DATE) AS reading_date,
       CAST(round(sum(CAST(kwh_reading AS DECIMAL(20,6))), 2) AS DOUBLE) AS total_kwh_daily_plan,
       count(kwh_reading) AS num_readings_daily_plan,
       {{avg2 kwh_reading}} AS avg_kwh_per_reading_daily_plan,
       CAST(round(CAST(round(sum(CAST(kwh_reading AS DECIMAL(20,6))), 2) AS DECIMAL(18,2))
                  * CAST(rate_per_kwh AS DECIMAL(18,8)), 2) AS DOUBLE) AS calculated_cost_daily_plan
FROM {{enriched_readings}}
GROUP BY plan_id, plan_name, rate_per_kwh, CAST(reading_timestamp AS DATE)
