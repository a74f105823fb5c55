SELECT customer_value_tier, count(*) AS customer_count, avg(lifetime_value) AS avg_lifetime_value
FROM gold_customer_360
GROUP BY customer_value_tier
