SELECT o.order_id, o.customer_id, o.order_timestamp, o.status, o.total_amount,
    v.version AS customer_version, v.full_name AS customer_name, v.city AS customer_city,
    v.state AS customer_state, v.customer_segment, v.loyalty_tier
FROM silver_orders o
LEFT JOIN customer_scd2_history v
    ON o.customer_id = v.customer_id AND v.valid_from <= o.order_timestamp
    AND (v.valid_to IS NULL OR o.order_timestamp < v.valid_to)
