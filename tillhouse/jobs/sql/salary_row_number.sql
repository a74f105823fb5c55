SELECT *, CAST(row_number() OVER (PARTITION BY department ORDER BY salary ASC NULLS FIRST, name ASC) AS INTEGER) AS row_number
FROM employees
