SELECT order_id, count(*) AS copies, count(DISTINCT source_file) AS files,
    count(DISTINCT (product_id, customer_id, product_name, category, quantity, unit_price, total_amount,
        order_date, order_timestamp, status, payment_method, discount_percent)) = 1 AS identical
FROM order_feed
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING count(*) >= 2
