WITH snapshot AS (
    SELECT * FROM customer_latest_snapshot
), per_customer AS (
    SELECT customer_id,
        count(*) AS total_orders,
        sum(CAST(total_amount AS DOUBLE)) AS lifetime_value,
        round(avg(CAST(total_amount AS DECIMAL(18, 2))), 6) AS avg_order_value,
        min(order_date) AS first_order_date,
        max(order_date) AS last_order_date,
        sum(quantity) AS total_items
    FROM silver_orders
    WHERE status IN ('COMPLETED', 'SHIPPED') AND customer_id IN (SELECT customer_id FROM snapshot)
    GROUP BY customer_id
), joined AS (
    SELECT c.customer_id, c.full_name, c.email, c.customer_segment, c.loyalty_tier, c.loyalty_points,
        c.customer_since, c.is_active, c.city, c.state,
        CAST(coalesce(m.total_orders, 0) AS BIGINT) AS total_orders,
        coalesce(m.lifetime_value, 0.0) AS lifetime_value,
        m.avg_order_value, m.first_order_date, m.last_order_date,
        CAST(coalesce(m.total_items, 0) AS BIGINT) AS total_items,
        CAST(DATE '2026-01-01' - m.last_order_date AS INTEGER) AS days_since_last_order
    FROM snapshot c LEFT JOIN per_customer m ON c.customer_id = m.customer_id
)
SELECT *,
    CASE WHEN lifetime_value >= 2000 THEN 'VIP' WHEN lifetime_value >= 500 THEN 'High Value'
         WHEN lifetime_value > 0 THEN 'Regular' ELSE 'New' END AS customer_value_tier,
    CASE WHEN days_since_last_order IS NULL THEN 'New Customer' WHEN days_since_last_order > 60 THEN 'High'
         WHEN days_since_last_order > 30 THEN 'Medium' ELSE 'Low' END AS churn_risk
FROM joined
