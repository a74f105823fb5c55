-- Walks from every id over shared addresses to all ids it can reach.
WITH RECURSIVE held AS (
    SELECT DISTINCT customer_id, email FROM silver_customers
), links AS (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS other
    FROM held a JOIN held b ON a.email = b.email AND a.customer_id <> b.customer_id
    WHERE strpos(a.email, '@') BETWEEN 2 AND length(a.email) - 1
), reach AS (
    SELECT DISTINCT customer_id, customer_id AS reached FROM held
    UNION
    SELECT r.customer_id, l.other FROM reach r JOIN links l ON r.reached = l.one
)
SELECT customer_id, min(reached) AS person_id, count(*) AS group_size FROM reach GROUP BY customer_id
