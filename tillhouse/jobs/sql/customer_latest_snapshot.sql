WITH valid AS (
    SELECT * FROM customer_feed
    WHERE customer_id IS NOT NULL AND coalesce(lower(trim(email, ' ')) LIKE '%@%', false)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY
        landed_at DESC NULLS LAST, source_file DESC NULLS LAST, first_name DESC NULLS LAST,
        last_name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST, city DESC NULLS LAST,
        state DESC NULLS LAST, country DESC NULLS LAST, created_date DESC NULLS LAST,
        is_active DESC NULLS LAST, customer_segment DESC NULLS LAST, loyalty_points DESC NULLS LAST) AS rn
    FROM valid
), cleaned AS (
    SELECT
        customer_id,
        array_to_string(list_transform(string_split(trim(first_name, ' '), ' '),
            lambda w: upper(w[1]) || lower(w[2:])), ' ') AS first_name,
        array_to_string(list_transform(string_split(trim(last_name, ' '), ' '),
            lambda w: upper(w[1]) || lower(w[2:])), ' ') AS last_name,
        lower(trim(email, ' ')) AS email,
        phone,
        array_to_string(list_transform(string_split(trim(city, ' '), ' '),
            lambda w: upper(w[1]) || lower(w[2:])), ' ') AS city,
        upper(trim(state, ' ')) AS state,
        country,
        customer_segment,
        is_active,
        TRY_CAST(loyalty_points AS INTEGER) AS loyalty_points,
        CASE WHEN regexp_matches(created_date, '^\d{4}-\d{2}-\d{2}')
             THEN TRY_CAST(substr(created_date, 1, 10) AS DATE) END AS customer_since,
        landed_at
    FROM ranked WHERE rn = 1
)
SELECT customer_id, first_name, last_name, email, phone, city, state, country, customer_segment,
    is_active, loyalty_points, customer_since,
    concat_ws(' ', first_name, last_name) AS full_name,
    CASE WHEN loyalty_points >= 3000 THEN 'Gold' WHEN loyalty_points >= 1000 THEN 'Silver'
         ELSE 'Bronze' END AS loyalty_tier,
    landed_at
FROM cleaned
