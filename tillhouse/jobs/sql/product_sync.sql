WITH kept AS (
    SELECT id, title, description, price,
        CAST(row_number() OVER (PARTITION BY id ORDER BY price DESC NULLS LAST, title ASC NULLS LAST,
            description ASC NULLS LAST) AS INTEGER) AS rank
    FROM api_products
), cheap AS (
    SELECT * FROM kept WHERE price <= 10
), stored AS (
    SELECT * FROM cheap WHERE NOT coalesce(id = 30, false)
)
SELECT * FROM cheap WHERE id IS NULL OR id NOT IN (SELECT id FROM stored WHERE id IS NOT NULL)
