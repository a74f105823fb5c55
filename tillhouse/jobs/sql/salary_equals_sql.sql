SELECT * FROM employees WHERE salary = 7600
