WITH messages AS (
  SELECT DISTINCT partition_id, sequence_number, product_id, base_price, order_timestamp_parsed AS t FROM {{parsed_messages}}
  WHERE product_id IS NOT NULL AND base_price IS NOT NULL AND order_timestamp_parsed IS NOT NULL
), marked AS (
  SELECT *, CASE WHEN base_price IS DISTINCT FROM lag(base_price) OVER w THEN 1 ELSE 0 END AS starts FROM messages
  WINDOW w AS (PARTITION BY product_id ORDER BY t, sequence_number, partition_id)
), numbered AS (
  SELECT *, CAST(sum(starts) OVER (PARTITION BY product_id ORDER BY t, sequence_number, partition_id) AS INTEGER) AS period FROM marked
), periods AS (
  SELECT product_id, period, any_value(base_price) AS base_price, min(t) AS valid_from, count(*) AS message_count FROM numbered GROUP BY ALL
)
SELECT product_id, period, base_price, valid_from, lead(valid_from) OVER (PARTITION BY product_id ORDER BY period) AS valid_to, message_count
FROM periods
