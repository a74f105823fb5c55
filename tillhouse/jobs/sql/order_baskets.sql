WITH placed AS (
    SELECT *, lag(order_timestamp) OVER (PARTITION BY customer_id ORDER BY order_timestamp, order_id) AS before
    FROM order_latest_state WHERE customer_id IS NOT NULL AND order_timestamp IS NOT NULL
), numbered AS (
    SELECT *, count_if(before IS NULL OR order_timestamp > before + INTERVAL 2 HOUR)
        OVER (PARTITION BY customer_id ORDER BY order_timestamp, order_id) AS basket
    FROM placed
)
SELECT customer_id, min(order_timestamp) AS basket_start, max(order_timestamp) AS basket_end,
    count(*) AS orders, count(DISTINCT product_id) AS products, CAST(sum(total_amount) AS DECIMAL(20, 2)) AS amount
FROM numbered GROUP BY customer_id, basket
