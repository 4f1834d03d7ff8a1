SELECT
  CASE WHEN ok THEN json_extract_string(j, '$.order_id') END AS order_id,
  CASE WHEN ok THEN json_extract_string(j, '$.customer_id') END AS customer_id,
  CASE WHEN ok THEN json_extract_string(j, '$.customer_name') END AS customer_name,
  CASE WHEN ok THEN json_extract_string(j, '$.location') END AS location,
  CASE WHEN ok THEN json_extract_string(j, '$.product_id') END AS product_id,
  CASE WHEN ok THEN json_extract_string(j, '$.product_name') END AS product_name,
  CASE WHEN ok THEN json_extract_string(j, '$.category') END AS category,
  CASE WHEN ok THEN json_extract_string(j, '$.brand') END AS brand,
  CASE WHEN ok THEN json_extract_string(j, '$.order_status') END AS order_status,
  CASE WHEN ok THEN json_extract_string(j, '$.payment_method') END AS payment_method,
  CASE WHEN ok THEN TRY_CAST(json_extract(j, '$.quantity') AS INTEGER) END AS quantity,
  CASE WHEN ok THEN TRY_CAST(json_extract(j, '$.discount_pct') AS DOUBLE) END AS discount_pct,
  CASE WHEN ok THEN TRY_CAST(json_extract(j, '$.total_amount') AS DOUBLE) END AS total_amount,
  CASE WHEN ok THEN TRY_CAST(json_extract(j, '$.base_price') AS DOUBLE) END AS base_price,
  CASE WHEN ok THEN TRY_CAST(json_extract(j, '$.unit_price') AS DOUBLE) END AS unit_price,
  CASE WHEN ok THEN json_extract_string(j, '$.order_timestamp') END AS order_timestamp,
  CASE WHEN ok AND regexp_full_match(json_extract_string(j, '$.order_timestamp'),
                                     '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?')
       THEN TRY_CAST(regexp_replace(replace(json_extract_string(j, '$.order_timestamp'), 'T', ' '), 'Z$', '')
                     AS TIMESTAMP) END AS order_timestamp_parsed,
  CAST(enqueuedTime AS TIMESTAMPTZ) AS event_time,
  "offset" AS eventhub_offset,
  sequenceNumber AS sequence_number,
  "partition" AS partition_id
FROM (
  SELECT *, CASE WHEN json_valid(j) THEN json_type(j) = 'OBJECT' ELSE false END AS ok
  FROM (SELECT *, decode(body) AS j FROM order_messages) raw
) m
