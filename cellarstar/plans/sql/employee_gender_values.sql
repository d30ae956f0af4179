SELECT gender, count(*) AS employees FROM employees GROUP BY gender
