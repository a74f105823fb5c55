SELECT city, count(customer_id) AS customer_count FROM customer_feed GROUP BY city ORDER BY city NULLS FIRST
