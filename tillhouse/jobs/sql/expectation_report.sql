WITH o AS (
    SELECT
        order_id IS NOT NULL AS valid_order_id,
        coalesce(TRY_CAST(total_amount AS DECIMAL(10, 2)) > 0, false) AS positive_amount,
        customer_id IS NOT NULL AS has_customer,
        coalesce(upper(trim(status, ' ')) IN ('COMPLETED', 'PENDING', 'SHIPPED', 'CANCELLED', 'RETURNED'), false) AS valid_status
    FROM order_feed
), c AS (
    SELECT
        customer_id IS NOT NULL AS valid_customer_id,
        coalesce(lower(trim(email, ' ')) LIKE '%@%', false) AS valid_email,
        (first_name IS NOT NULL OR last_name IS NOT NULL) AS has_name
    FROM customer_feed
)
SELECT 'silver_orders' AS dataset, 'valid_order_id' AS rule, 'drop' AS action,
       CAST(count_if(valid_order_id) AS BIGINT) AS passed, CAST(count_if(NOT valid_order_id) AS BIGINT) AS failed FROM o
UNION ALL SELECT 'silver_orders', 'positive_amount', 'drop', count_if(positive_amount), count_if(NOT positive_amount) FROM o
UNION ALL SELECT 'silver_orders', 'has_customer', 'warn', count_if(has_customer), count_if(NOT has_customer) FROM o
UNION ALL SELECT 'silver_orders', 'valid_status', 'warn', count_if(valid_status), count_if(NOT valid_status) FROM o
UNION ALL SELECT 'silver_customers', 'valid_customer_id', 'drop', count_if(valid_customer_id), count_if(NOT valid_customer_id) FROM c
UNION ALL SELECT 'silver_customers', 'valid_email', 'drop', count_if(valid_email), count_if(NOT valid_email) FROM c
UNION ALL SELECT 'silver_customers', 'has_name', 'warn', count_if(has_name), count_if(NOT has_name) FROM c
