SELECT plan_id, plan_name, rate_per_kwh,
       CASE WHEN regexp_full_match(effective_start_date, '\d{1,2}/\d{1,2}/\d{4}')
            THEN CAST(TRY_STRPTIME(effective_start_date, '%m/%d/%Y') AS DATE) END AS effective_start_date,
       CASE WHEN regexp_full_match(effective_end_date, '\d{1,2}/\d{1,2}/\d{4}')
            THEN CAST(TRY_STRPTIME(effective_end_date, '%m/%d/%Y') AS DATE) END AS effective_end_date
FROM tariff_plans
WHERE plan_id IS NOT NULL AND rate_per_kwh > 0
