SELECT churn_risk, customer_value_tier, count(*) AS customers, sum(lifetime_value) AS lifetime_value,
    avg(days_since_last_order) AS avg_days_since_last_order
FROM customer_360_latest
GROUP BY churn_risk, customer_value_tier
