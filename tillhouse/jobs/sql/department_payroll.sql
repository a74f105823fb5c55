SELECT department, sum(salary) AS Total FROM employees GROUP BY department ORDER BY Total DESC NULLS LAST
