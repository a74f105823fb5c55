SELECT order_date, CAST(count(DISTINCT customer_id) AS DOUBLE) AS approx_customers, count(*) AS orders
FROM silver_orders
WHERE status IN ('COMPLETED', 'SHIPPED')
GROUP BY order_date
