SELECT customer_state, customer_city, count(*) AS orders,
    CAST(sum(total_amount) AS DECIMAL(20, 2)) AS revenue, count(DISTINCT customer_id) AS customers
FROM orders_enriched
WHERE status IN ('COMPLETED', 'SHIPPED')
GROUP BY customer_state, customer_city
