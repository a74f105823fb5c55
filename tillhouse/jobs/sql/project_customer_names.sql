SELECT customer_id, first_name FROM customer_feed
