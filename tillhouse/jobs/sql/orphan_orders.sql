SELECT order_id, customer_id, product_id, order_date, status, total_amount
FROM silver_orders o
WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.customer_id = o.customer_id)
