WITH r AS (
  SELECT p.*, CAST(p.reading_timestamp AS DATE) AS reading_date,
         p.customer_id IN (SELECT customer_id FROM energy_customers WHERE customer_id IS NOT NULL) AS known
  FROM {{readings_parsed}} p),
base AS (
  SELECT reading_date, count(*) AS rows,
         count(*) FILTER (WHERE reading_timestamp IS NULL) AS unparsed_time,
         count(*) FILTER (WHERE NOT coalesce(kwh_reading > 0, false)) AS nonpositive_kwh,
         count(*) FILTER (WHERE NOT coalesce(known, false)) AS unknown_customer
  FROM r GROUP BY reading_date),
copies AS (
  SELECT reading_date, sum(c - 1) AS repeated_rows
  FROM (SELECT reading_date, customer_id, kwh_reading, metername, raw_source, "timestamp", source_file,
               count(*) AS c
        FROM r GROUP BY ALL) g
  GROUP BY reading_date)
SELECT b.reading_date, b.rows, b.unparsed_time, b.nonpositive_kwh, b.unknown_customer,
       CAST(c.repeated_rows AS BIGINT) AS repeated_rows
FROM base b LEFT JOIN copies c ON b.reading_date IS NOT DISTINCT FROM c.reading_date
