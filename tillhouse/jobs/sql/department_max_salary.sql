SELECT name, salary, department, max(salary) OVER (PARTITION BY department) AS max_salary FROM employees
