-- Silver orders (clock columns left out): lenient casts, trimmed text, drop rules applied.
WITH projected AS (
    SELECT
        order_id,
        customer_id,
        product_id,
        trim(product_name, ' ') AS product_name,
        category AS product_category,
        TRY_CAST(trunc(quantity) AS INTEGER) AS quantity,
        TRY_CAST(unit_price AS DECIMAL(10, 2)) AS unit_price,
        TRY_CAST(total_amount AS DECIMAL(10, 2)) AS total_amount,
        TRY_CAST(discount_percent AS DECIMAL(5, 2)) AS discount_percent,
        CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}')
             THEN TRY_CAST(order_date AS DATE) END AS order_date,
        CASE WHEN regexp_full_match(order_timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?')
             THEN TRY_CAST(replace(replace(order_timestamp, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS order_timestamp,
        upper(trim(status, ' ')) AS status,
        payment_method
    FROM order_feed
)
SELECT
    *,
    strftime(order_date, '%Y-%m') AS order_month,
    coalesce(total_amount >= 500, false) AS is_high_value,
    CASE WHEN discount_percent IS NOT NULL
         THEN CAST(total_amount * discount_percent AS DOUBLE) / 100 ELSE 0.0 END AS discount_amount
FROM projected
WHERE order_id IS NOT NULL AND total_amount > 0
