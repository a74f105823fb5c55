SELECT order_month, product_category, count(*) AS orders,
    CAST(sum(total_amount) AS DECIMAL(20, 2)) AS gross_revenue,
    sum(discount_amount) AS total_discounts,
    CAST(sum(total_amount) AS DOUBLE) - sum(discount_amount) AS net_revenue
FROM silver_orders
WHERE status IN ('COMPLETED', 'SHIPPED')
GROUP BY order_month, product_category
