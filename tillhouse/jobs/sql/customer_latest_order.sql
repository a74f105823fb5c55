SELECT customer_id, order_id, order_timestamp, total_amount, status, product_id
FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_timestamp DESC NULLS LAST,
        order_id DESC NULLS LAST, total_amount DESC NULLS LAST, status DESC NULLS LAST,
        product_id DESC NULLS LAST) AS rn
    FROM silver_orders WHERE customer_id IS NOT NULL
) WHERE rn = 1
