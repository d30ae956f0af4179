SELECT employee_id, full_name, starts_with(full_name, ' ') AS leading,
       ends_with(full_name, ' ') AS trailing, contains(full_name, '  ') AS doubled
FROM employees
WHERE full_name IS NOT NULL
  AND (starts_with(full_name, ' ') OR ends_with(full_name, ' ') OR contains(full_name, '  '))
