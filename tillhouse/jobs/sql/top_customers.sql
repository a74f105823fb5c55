SELECT CAST(row_number() OVER (ORDER BY lifetime_value DESC, customer_id ASC) AS INTEGER) AS position,
    customer_id, lifetime_value, total_orders, customer_value_tier
FROM gold_customer_360
ORDER BY lifetime_value DESC, customer_id ASC
LIMIT 10
