WITH bought AS (
  SELECT DISTINCT customer_id, product_id FROM {{parsed_messages}} WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
), reach AS (SELECT product_id, count(*) AS n FROM bought GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS customers_both, any_value(ra.n) AS customers_a, any_value(rb.n) AS customers_b,
       count(*) * (SELECT count(DISTINCT customer_id) FROM bought) / (any_value(ra.n) * any_value(rb.n)) AS lift
FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id < b.product_id
JOIN reach ra ON ra.product_id = a.product_id JOIN reach rb ON rb.product_id = b.product_id
GROUP BY a.product_id, b.product_id
