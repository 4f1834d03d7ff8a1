SELECT CAST(row_number() OVER (ORDER BY order_timestamp DESC NULLS LAST, partition_id ASC,
                               sequence_number DESC) AS INTEGER) AS rank,
       order_id, customer_id, product_name, total_amount, order_status, order_timestamp
FROM {{silver_orders}}
ORDER BY order_timestamp DESC NULLS LAST, partition_id ASC, sequence_number DESC
LIMIT 10
