WITH parsed AS (
    SELECT order_id, source_file, landed_at,
        CASE WHEN regexp_full_match(order_timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?')
             THEN TRY_CAST(replace(replace(order_timestamp, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS order_ts
    FROM order_feed
)
SELECT order_id, source_file, order_ts, landed_at,
    (epoch_us(landed_at) - epoch_us(order_ts)) / 3600e6 AS delay_hours
FROM parsed
WHERE order_ts IS NOT NULL AND epoch_us(landed_at) - epoch_us(order_ts) > 24 * 3600e6
