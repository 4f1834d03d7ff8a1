WITH ordered AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('week', order_timestamp_parsed) AS DATE) AS week
  FROM {{parsed_messages}} WHERE customer_id IS NOT NULL AND order_timestamp_parsed IS NOT NULL
), cohorts AS (SELECT customer_id, min(week) AS cohort_week FROM ordered GROUP BY customer_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY cohort_week)
SELECT cohort_week, (week - cohort_week) // 7 AS weeks_later, cohort_size, count(*) AS active_customers,
       count(*) / cohort_size * 100 AS retention_pct
FROM ordered JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_week)
GROUP BY cohort_week, week, cohort_size
