SELECT id, title, description, price,
    CAST(row_number() OVER (PARTITION BY id ORDER BY price DESC NULLS LAST, title ASC NULLS LAST,
        description ASC NULLS LAST) AS INTEGER) AS rank
FROM api_products
