WITH flagged AS (
    SELECT *,
        list_filter([CASE WHEN order_id IS NULL THEN 'valid_order_id' END,
                     CASE WHEN NOT coalesce(TRY_CAST(total_amount AS DECIMAL(10, 2)) > 0, false)
                          THEN 'positive_amount' END], lambda x: x IS NOT NULL) AS failed_rules
    FROM order_feed
)
SELECT * FROM flagged WHERE len(failed_rules) > 0
