SELECT product_id, product_name, category, brand, base_price, unit_price
FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id
                               ORDER BY event_time, partition_id, sequence_number) AS rn
  FROM {{parsed_messages}} WHERE product_id IS NOT NULL) t
WHERE rn = 1
