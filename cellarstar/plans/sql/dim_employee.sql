SELECT CAST(row_number() OVER (ORDER BY employee_id NULLS FIRST, full_name NULLS FIRST,
                                        hire_date NULLS FIRST, birth_date NULLS FIRST,
                                        category NULLS FIRST, education_level NULLS FIRST,
                                        gender NULLS FIRST) + 9 AS BIGINT) AS employee_key,
       employee_id, full_name AS name, gender, category, education_level AS education, birth_date,
       hire_date
FROM {{employee_master}}
UNION ALL
SELECT -1, -1, 'Empleado Desconocido', NULL, NULL, NULL, NULL, NULL
