SELECT * FROM (
    SELECT *, CAST(rank() OVER (PARTITION BY department ORDER BY salary DESC NULLS LAST) AS INTEGER) AS rank
    FROM employees
) WHERE rank = 2
