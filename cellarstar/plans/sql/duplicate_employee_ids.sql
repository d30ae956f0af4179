SELECT employee_id, count(*) AS rows, count(DISTINCT full_name) AS distinct_names
FROM employees GROUP BY employee_id HAVING count(*) > 1 OR employee_id IS NULL
