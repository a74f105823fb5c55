WITH flagged AS (
    SELECT *,
        list_filter([CASE WHEN customer_id IS NULL THEN 'valid_customer_id' END,
                     CASE WHEN NOT coalesce(lower(trim(email, ' ')) LIKE '%@%', false)
                          THEN 'valid_email' END], lambda x: x IS NOT NULL) AS failed_rules
    FROM customer_feed
)
SELECT * FROM flagged WHERE len(failed_rules) > 0
