SELECT name, salary, department, salary * 0.1 AS Bonus FROM employees
