SELECT DISTINCT name, salary, department FROM employees
