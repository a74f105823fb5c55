WITH o AS (
    SELECT
        CAST(landed_at AS DATE) AS landed_date,
        order_id IS NOT NULL AS valid_order_id,
        coalesce(TRY_CAST(total_amount AS DECIMAL(10, 2)) > 0, false) AS positive_amount,
        customer_id IS NOT NULL AS has_customer,
        coalesce(upper(trim(status, ' ')) IN ('COMPLETED', 'PENDING', 'SHIPPED', 'CANCELLED', 'RETURNED'), false) AS valid_status
    FROM order_feed
), c AS (
    SELECT
        CAST(landed_at AS DATE) AS landed_date,
        customer_id IS NOT NULL AS valid_customer_id,
        coalesce(lower(trim(email, ' ')) LIKE '%@%', false) AS valid_email,
        (first_name IS NOT NULL OR last_name IS NOT NULL) AS has_name
    FROM customer_feed
), counts AS (
    SELECT 'silver_orders' AS dataset, landed_date, 'valid_order_id' AS rule, 'drop' AS action,
           count_if(valid_order_id) AS passed, count_if(NOT valid_order_id) AS failed FROM o GROUP BY landed_date
    UNION ALL SELECT 'silver_orders', landed_date, 'positive_amount', 'drop', count_if(positive_amount), count_if(NOT positive_amount) FROM o GROUP BY landed_date
    UNION ALL SELECT 'silver_orders', landed_date, 'has_customer', 'warn', count_if(has_customer), count_if(NOT has_customer) FROM o GROUP BY landed_date
    UNION ALL SELECT 'silver_orders', landed_date, 'valid_status', 'warn', count_if(valid_status), count_if(NOT valid_status) FROM o GROUP BY landed_date
    UNION ALL SELECT 'silver_customers', landed_date, 'valid_customer_id', 'drop', count_if(valid_customer_id), count_if(NOT valid_customer_id) FROM c GROUP BY landed_date
    UNION ALL SELECT 'silver_customers', landed_date, 'valid_email', 'drop', count_if(valid_email), count_if(NOT valid_email) FROM c GROUP BY landed_date
    UNION ALL SELECT 'silver_customers', landed_date, 'has_name', 'warn', count_if(has_name), count_if(NOT has_name) FROM c GROUP BY landed_date
)
SELECT dataset, landed_date, rule, action,
       CAST(passed + failed AS BIGINT) AS rows, CAST(passed AS BIGINT) AS passed, CAST(failed AS BIGINT) AS failed,
       round(passed / (passed + failed), 4) AS pass_rate
FROM counts
