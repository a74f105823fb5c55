SELECT e.department, e.name, e.salary, m.avg_salary
FROM employees e
JOIN (SELECT department, avg(salary) AS avg_salary FROM employees WHERE department IS NOT NULL GROUP BY department) m
  ON e.department = m.department
WHERE e.salary > m.avg_salary
