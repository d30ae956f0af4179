WITH e AS (
  SELECT *, trim(employment_date, ' ') AS h, trim(birth_date, ' ') AS b FROM employees
  WHERE employee_id IS NOT NULL
), parsed AS (
  SELECT e.*,
    COALESCE(
      CASE WHEN regexp_full_match(h, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN TRY_CAST(split_part(h, '/', 3) || '-' || lpad(split_part(h, '/', 1), 2, '0') || '-' || lpad(split_part(h, '/', 2), 2, '0') AS DATE) END,
      CASE WHEN regexp_full_match(h, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN TRY_CAST(split_part(h, '-', 3) || '-' || lpad(split_part(h, '-', 1), 2, '0') || '-' || lpad(split_part(h, '-', 2), 2, '0') AS DATE) END,
      CASE WHEN regexp_full_match(h, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN TRY_CAST(split_part(h, '-', 1) || '-' || lpad(split_part(h, '-', 2), 2, '0') || '-' || lpad(split_part(h, '-', 3), 2, '0') AS DATE) END,
      CASE WHEN regexp_full_match(h, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN TRY_CAST(split_part(h, '/', 1) || '-' || lpad(split_part(h, '/', 2), 2, '0') || '-' || lpad(split_part(h, '/', 3), 2, '0') AS DATE) END,
      CASE WHEN regexp_full_match(h, '[0-9]{8}') THEN TRY_CAST(substr(h, 1, 4) || '-' || substr(h, 5, 2) || '-' || substr(h, 7, 2) AS DATE) END,
      CASE WHEN regexp_full_match(h, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN TRY_CAST((CASE WHEN CAST(split_part(h, '/', 3) AS INTEGER) < 50 THEN '20' ELSE '19' END) || split_part(h, '/', 3) || '-' || lpad(split_part(h, '/', 1), 2, '0') || '-' || lpad(split_part(h, '/', 2), 2, '0') AS DATE) END
    ) AS hire_date_p,
    COALESCE(
      CASE WHEN regexp_full_match(b, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN TRY_CAST(split_part(b, '/', 3) || '-' || lpad(split_part(b, '/', 1), 2, '0') || '-' || lpad(split_part(b, '/', 2), 2, '0') AS DATE) END,
      CASE WHEN regexp_full_match(b, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN TRY_CAST(split_part(b, '-', 3) || '-' || lpad(split_part(b, '-', 1), 2, '0') || '-' || lpad(split_part(b, '-', 2), 2, '0') AS DATE) END,
      CASE WHEN regexp_full_match(b, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN TRY_CAST(split_part(b, '-', 1) || '-' || lpad(split_part(b, '-', 2), 2, '0') || '-' || lpad(split_part(b, '-', 3), 2, '0') AS DATE) END,
      CASE WHEN regexp_full_match(b, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN TRY_CAST(split_part(b, '/', 1) || '-' || lpad(split_part(b, '/', 2), 2, '0') || '-' || lpad(split_part(b, '/', 3), 2, '0') AS DATE) END,
      CASE WHEN regexp_full_match(b, '[0-9]{8}') THEN TRY_CAST(substr(b, 1, 4) || '-' || substr(b, 5, 2) || '-' || substr(b, 7, 2) AS DATE) END,
      CASE WHEN regexp_full_match(b, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN TRY_CAST((CASE WHEN CAST(split_part(b, '/', 3) AS INTEGER) < 50 THEN '20' ELSE '19' END) || split_part(b, '/', 3) || '-' || lpad(split_part(b, '/', 1), 2, '0') || '-' || lpad(split_part(b, '/', 2), 2, '0') AS DATE) END
    ) AS birth_date_p
  FROM e
)
SELECT CAST(trunc(employee_id) AS BIGINT) AS employee_id, full_name, category,
       hire_date_p AS hire_date, birth_date_p AS birth_date, education_level, gender
FROM parsed
