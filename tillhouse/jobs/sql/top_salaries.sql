SELECT CAST(row_number() OVER (ORDER BY salary DESC NULLS LAST, name ASC, department ASC NULLS LAST) AS INTEGER) AS position,
    name, salary, department
FROM employees
ORDER BY salary DESC NULLS LAST, name ASC, department ASC NULLS LAST
LIMIT 3
