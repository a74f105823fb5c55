SELECT product_id, CAST(count(DISTINCT customer_id) AS DOUBLE) AS approx_buyers, count(*) AS times_ordered
FROM silver_orders
WHERE status = 'COMPLETED'
GROUP BY product_id
