SELECT a.name AS a_name, a.salary, b.name AS b_name, b.department
FROM employees a JOIN employees b ON a.name = b.name
