SELECT DISTINCT department FROM employees
