SELECT count(*) AS total_rows, count_if(order_id IS NULL) AS null_order_ids,
    count_if(total_amount < 0) AS negative_amounts, count_if(customer_id IS NULL) AS null_customer_ids
FROM order_feed
