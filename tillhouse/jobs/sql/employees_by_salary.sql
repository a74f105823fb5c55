SELECT * FROM employees ORDER BY salary DESC NULLS LAST
