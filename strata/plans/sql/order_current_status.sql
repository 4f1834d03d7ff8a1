SELECT order_id, order_status, customer_id, messages, first_seen, last_seen
FROM (
  SELECT order_id, lower(trim(order_status)) AS order_status, customer_id,
         row_number() OVER (PARTITION BY order_id ORDER BY event_time DESC, partition_id DESC,
                            sequence_number DESC) AS rn,
         count(*) OVER (PARTITION BY order_id) AS messages,
         timezone('UTC', min(event_time) OVER (PARTITION BY order_id)) AS first_seen,
         timezone('UTC', max(event_time) OVER (PARTITION BY order_id)) AS last_seen
  FROM (SELECT *, row_number() OVER (PARTITION BY partition_id, sequence_number ORDER BY eventhub_offset) AS d
        FROM {{parsed_messages}} WHERE order_id IS NOT NULL) x
  WHERE d = 1) t
WHERE rn = 1
