-- The last valid record of each order, cleaned like silver orders (clock columns left out).
WITH valid AS (
    SELECT *, min(landed_at) OVER (PARTITION BY order_id) AS first_landed_at,
        row_number() OVER (PARTITION BY order_id ORDER BY
            landed_at DESC, source_file DESC, customer_id DESC NULLS LAST, product_id DESC NULLS LAST,
            product_name DESC NULLS LAST, category DESC NULLS LAST, quantity DESC NULLS LAST,
            unit_price DESC NULLS LAST, total_amount DESC NULLS LAST, order_date DESC NULLS LAST,
            order_timestamp DESC NULLS LAST, status DESC NULLS LAST, payment_method DESC NULLS LAST,
            discount_percent DESC NULLS LAST) AS rn
    FROM order_feed
    WHERE order_id IS NOT NULL AND TRY_CAST(total_amount AS DECIMAL(10, 2)) > 0
), cleaned AS (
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
        payment_method,
        landed_at,
        first_landed_at
    FROM valid WHERE rn = 1
)
SELECT * EXCLUDE (landed_at, first_landed_at),
    strftime(order_date, '%Y-%m') AS order_month,
    coalesce(total_amount >= 500, false) AS is_high_value,
    CASE WHEN discount_percent IS NOT NULL
         THEN CAST(total_amount * discount_percent AS DOUBLE) / 100 ELSE 0.0 END AS discount_amount,
    landed_at, first_landed_at
FROM cleaned
