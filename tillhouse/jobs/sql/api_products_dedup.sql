SELECT id, title, description, price FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY price DESC NULLS LAST, title ASC NULLS LAST,
        description ASC NULLS LAST) AS rn
    FROM api_products
) WHERE rn = 1
