SELECT raw, COALESCE(
    CASE WHEN regexp_full_match(t, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN TRY_CAST(split_part(t, '/', 3) || '-' || lpad(split_part(t, '/', 1), 2, '0') || '-' || lpad(split_part(t, '/', 2), 2, '0') AS DATE) END,
    CASE WHEN regexp_full_match(t, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN TRY_CAST(split_part(t, '-', 3) || '-' || lpad(split_part(t, '-', 1), 2, '0') || '-' || lpad(split_part(t, '-', 2), 2, '0') AS DATE) END,
    CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN TRY_CAST(split_part(t, '-', 1) || '-' || lpad(split_part(t, '-', 2), 2, '0') || '-' || lpad(split_part(t, '-', 3), 2, '0') AS DATE) END,
    CASE WHEN regexp_full_match(t, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN TRY_CAST(split_part(t, '/', 1) || '-' || lpad(split_part(t, '/', 2), 2, '0') || '-' || lpad(split_part(t, '/', 3), 2, '0') AS DATE) END,
    CASE WHEN regexp_full_match(t, '[0-9]{8}') THEN TRY_CAST(substr(t, 1, 4) || '-' || substr(t, 5, 2) || '-' || substr(t, 7, 2) AS DATE) END,
    CASE WHEN regexp_full_match(t, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN TRY_CAST((CASE WHEN CAST(split_part(t, '/', 3) AS INTEGER) < 50 THEN '20' ELSE '19' END) || split_part(t, '/', 3) || '-' || lpad(split_part(t, '/', 1), 2, '0') || '-' || lpad(split_part(t, '/', 2), 2, '0') AS DATE) END
  ) AS parsed
FROM (SELECT raw, trim(raw, ' ') AS t FROM (
  SELECT employment_date AS raw FROM employees UNION SELECT birth_date FROM employees))
