SELECT 'orders' AS entity, source_file, count(*) AS row_count, max(landed_at) AS landed_at,
    min(landed_at) AS first_row_at
FROM order_feed GROUP BY source_file
UNION ALL
SELECT 'customers', source_file, count(*), max(landed_at), min(landed_at)
FROM customer_feed GROUP BY source_file
