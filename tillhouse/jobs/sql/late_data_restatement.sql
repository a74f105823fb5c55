WITH rows AS (
    SELECT
        category AS product_category,
        CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}')
             THEN TRY_CAST(order_date AS DATE) END AS order_date,
        TRY_CAST(total_amount AS DECIMAL(10, 2)) AS total_amount,
        upper(trim(status, ' ')) AS status,
        landed_at
    FROM order_feed
    WHERE order_id IS NOT NULL AND TRY_CAST(total_amount AS DECIMAL(10, 2)) > 0
), a AS (
    SELECT order_date, product_category, count(*) AS n, sum(total_amount) AS rev
    FROM rows WHERE status IN ('COMPLETED', 'SHIPPED') AND landed_at <= TIMESTAMP '2025-07-01 00:00:00'
    GROUP BY ALL
), b AS (
    SELECT order_date, product_category, count(*) AS n, sum(total_amount) AS rev
    FROM rows WHERE status IN ('COMPLETED', 'SHIPPED')
    GROUP BY ALL
)
SELECT coalesce(a.order_date, b.order_date) AS order_date,
    coalesce(a.product_category, b.product_category) AS product_category,
    a.n AS orders_before, b.n AS orders_after,
    CAST(a.rev AS DECIMAL(20, 2)) AS revenue_before, CAST(b.rev AS DECIMAL(20, 2)) AS revenue_after
FROM a FULL OUTER JOIN b
  ON a.order_date IS NOT DISTINCT FROM b.order_date AND a.product_category IS NOT DISTINCT FROM b.product_category
WHERE a.n IS NULL OR b.n IS NULL OR a.n <> b.n OR a.rev IS DISTINCT FROM b.rev
