SELECT * FROM employees WHERE salary > 7500
