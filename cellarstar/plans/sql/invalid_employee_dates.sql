SELECT e.employee_id, e.full_name, 'employment_date' AS date_column, e.employment_date AS raw_value
FROM employees e LEFT JOIN {{employee_date_texts}} p ON p.raw = e.employment_date
WHERE p.parsed IS NULL
UNION ALL
SELECT e.employee_id, e.full_name, 'birth_date', e.birth_date
FROM employees e LEFT JOIN {{employee_date_texts}} p ON p.raw = e.birth_date
WHERE p.parsed IS NULL
