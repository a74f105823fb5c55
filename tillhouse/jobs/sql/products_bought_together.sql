WITH bought AS (
    SELECT DISTINCT customer_id, product_id FROM silver_orders
    WHERE status = 'COMPLETED' AND customer_id IS NOT NULL AND product_id IS NOT NULL
), buyers AS (
    SELECT product_id, count(*) AS buyers FROM bought GROUP BY product_id
), pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS buyers_both
    FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id < b.product_id
    GROUP BY ALL
)
SELECT product_a, product_b, buyers_both, a.buyers AS buyers_a, b.buyers AS buyers_b,
    buyers_both::DOUBLE * (SELECT count(DISTINCT customer_id) FROM bought) / (a.buyers::DOUBLE * b.buyers) AS lift
FROM pairs JOIN buyers a ON product_a = a.product_id JOIN buyers b ON product_b = b.product_id
