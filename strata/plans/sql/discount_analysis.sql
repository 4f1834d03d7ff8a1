SELECT product_id, product_name, brand, category, avg_discount_pct, total_discount_amount, total_revenue,
       CASE WHEN total_revenue + total_discount_amount <> 0
            THEN round(total_discount_amount * 100 / (total_revenue + total_discount_amount), 2) END
         AS discount_rate_pct
FROM {{product_performance}}
WHERE avg_discount_pct > 0
