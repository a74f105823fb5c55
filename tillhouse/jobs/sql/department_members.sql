SELECT * FROM employees WHERE department = 'Operations'
