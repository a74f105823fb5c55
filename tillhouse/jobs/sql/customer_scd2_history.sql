WITH compared AS (
    SELECT *,
        row(first_name, last_name, email, phone, city, state, country, customer_segment, is_active,
            loyalty_points, customer_since, full_name, loyalty_tier)::VARCHAR AS state_text,
        lag(state_text) OVER (PARTITION BY customer_id ORDER BY landed_at) AS earlier_text
    FROM customer_records
), starts AS (
    SELECT * FROM compared WHERE state_text IS DISTINCT FROM earlier_text
)
SELECT customer_id, first_name, last_name, email, phone, city, state, country, customer_segment,
    is_active, loyalty_points, customer_since, full_name, loyalty_tier,
    row_number() OVER (PARTITION BY customer_id ORDER BY landed_at) AS version,
    landed_at AS valid_from,
    lead(landed_at) OVER (PARTITION BY customer_id ORDER BY landed_at) AS valid_to,
    valid_to IS NULL AS is_current
FROM starts
