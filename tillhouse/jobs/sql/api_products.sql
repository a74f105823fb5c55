-- Typed product rows of every status-200 page whose body is a JSON object.
WITH readable AS (
    SELECT page_id, body FROM api_pages
    WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
), items AS (
    SELECT page_id, unnest(json_extract(body, '$.products[*]')) AS e FROM readable
)
SELECT
    page_id,
    CASE WHEN json_type(e, '$.id') IN ('BIGINT', 'UBIGINT')
          AND TRY_CAST(json_extract_string(e, '$.id') AS BIGINT) BETWEEN -2147483648 AND 2147483647
         THEN CAST(json_extract_string(e, '$.id') AS INTEGER) END AS id,
    CASE WHEN json_type(e, '$.title') = 'VARCHAR' THEN json_extract_string(e, '$.title') END AS title,
    CASE WHEN json_type(e, '$.description') = 'VARCHAR' THEN json_extract_string(e, '$.description') END AS description,
    CASE WHEN json_type(e, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN CAST(json_extract_string(e, '$.price') AS DOUBLE) END AS price
FROM items
