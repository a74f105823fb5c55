WITH sold AS (
    SELECT customer_id, order_date, min(order_date) OVER (PARTITION BY customer_id) AS first_date
    FROM silver_orders
    WHERE status IN ('COMPLETED', 'SHIPPED') AND customer_id IS NOT NULL AND order_date IS NOT NULL
), counts AS (
    SELECT strftime(first_date, '%Y-%m') AS cohort_month, date_diff('month', first_date, order_date) AS months_since,
        count(DISTINCT customer_id) AS active_customers
    FROM sold GROUP BY ALL
), cohorts AS (
    SELECT strftime(first_date, '%Y-%m') AS cohort_month, count(DISTINCT customer_id) AS cohort_customers
    FROM sold GROUP BY ALL
)
SELECT cohort_month, months_since, active_customers, cohort_customers,
    active_customers / cohort_customers AS retention
FROM counts JOIN cohorts USING (cohort_month)
