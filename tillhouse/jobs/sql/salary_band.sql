SELECT *, CASE WHEN salary > 7500 THEN 'High' ELSE 'Low' END AS Category FROM employees
