SELECT customer_id, first_name, last_name, email, phone, city AS Town, state, country, created_date,
    is_active, customer_segment, loyalty_points, source_file, landed_at
FROM customer_feed
