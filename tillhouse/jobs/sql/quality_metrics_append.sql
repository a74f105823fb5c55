WITH o AS (
    SELECT order_id IS NOT NULL
        AND coalesce(TRY_CAST(total_amount AS DECIMAL(10, 2)) > 0, false)
        AND customer_id IS NOT NULL
        AND coalesce(upper(trim(status, ' ')) IN ('COMPLETED', 'PENDING', 'SHIPPED', 'CANCELLED', 'RETURNED'), false) AS ok
    FROM order_feed
), c AS (
    SELECT customer_id IS NOT NULL
        AND coalesce(lower(trim(email, ' ')) LIKE '%@%', false)
        AND (first_name IS NOT NULL OR last_name IS NOT NULL) AS ok
    FROM customer_feed
)
SELECT DATE '2026-01-01' AS metric_date, 'silver_orders' AS table_name, count(*) AS total_records,
    CASE WHEN count(*) > 0 THEN count_if(ok) / count(*) END AS quality_score
FROM o
UNION ALL
SELECT DATE '2026-01-01', 'silver_customers', count(*), CASE WHEN count(*) > 0 THEN count_if(ok) / count(*) END
FROM c
