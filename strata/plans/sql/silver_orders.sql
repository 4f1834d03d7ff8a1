SELECT o.order_id, o.customer_id, o.customer_name, o.location, o.product_id,
       p.product_name, p.category, p.brand, p.base_price, p.unit_price,
       lower(trim(o.order_status)) AS order_status, o.payment_method, o.quantity, o.discount_pct, o.total_amount,
       o.order_timestamp_parsed AS order_timestamp,
       CAST(o.order_timestamp_parsed AS DATE) AS order_date,
       CAST(hour(o.order_timestamp_parsed) AS INTEGER) AS order_hour,
       CAST(dayofweek(o.order_timestamp_parsed) + 1 AS INTEGER) AS day_of_week,
       o.quantity * p.unit_price AS line_total,
       o.total_amount - o.quantity * p.unit_price AS discount_amount,
       p.product_name IS NOT NULL AS has_product_info,
       o.quantity > 0 AS is_valid_quantity,
       o.total_amount > 0 AS is_valid_amount,
       CASE WHEN o.quantity IS NOT NULL AND o.total_amount IS NOT NULL
            THEN CAST(p.product_name IS NOT NULL AS INTEGER) + CAST(o.quantity > 0 AS INTEGER)
                 + CAST(o.total_amount > 0 AS INTEGER) END AS data_quality_score,
       o.partition_id, o.sequence_number, timezone('UTC', o.event_time) AS event_time
FROM (
  SELECT *, row_number() OVER (PARTITION BY partition_id, sequence_number ORDER BY eventhub_offset) AS rn
  FROM {{parsed_messages}} WHERE order_id IS NOT NULL) o
LEFT JOIN {{bronze_products_latest}} p ON o.product_id = p.product_id
WHERE o.rn = 1
