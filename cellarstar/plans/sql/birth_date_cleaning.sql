SELECT raw_text, kept_chars,
  COALESCE(
    CASE WHEN regexp_full_match(kept_chars, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN TRY_CAST(
      split_part(kept_chars, '/', 3) || '-' || lpad(split_part(kept_chars, '/', 1), 2, '0') || '-'
      || lpad(split_part(kept_chars, '/', 2), 2, '0') AS DATE) END,
    CASE WHEN regexp_full_match(kept_chars, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN TRY_CAST(
      split_part(kept_chars, '-', 3) || '-' || lpad(split_part(kept_chars, '-', 1), 2, '0') || '-'
      || lpad(split_part(kept_chars, '-', 2), 2, '0') AS DATE) END,
    CASE WHEN regexp_full_match(kept_chars, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN TRY_CAST(
      split_part(kept_chars, '-', 1) || '-' || lpad(split_part(kept_chars, '-', 2), 2, '0') || '-'
      || lpad(split_part(kept_chars, '-', 3), 2, '0') AS DATE) END,
    CASE WHEN regexp_full_match(kept_chars, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN TRY_CAST(
      split_part(kept_chars, '/', 1) || '-' || lpad(split_part(kept_chars, '/', 2), 2, '0') || '-'
      || lpad(split_part(kept_chars, '/', 3), 2, '0') AS DATE) END,
    CASE WHEN regexp_full_match(kept_chars, '[0-9]{8}') THEN TRY_CAST(
      substr(kept_chars, 1, 4) || '-' || substr(kept_chars, 5, 2) || '-' || substr(kept_chars, 7, 2)
      AS DATE) END,
    CASE WHEN regexp_full_match(kept_chars, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN TRY_CAST(
      (CASE WHEN CAST(split_part(kept_chars, '/', 3) AS INTEGER) < 50 THEN '20' ELSE '19' END)
      || split_part(kept_chars, '/', 3) || '-' || lpad(split_part(kept_chars, '/', 1), 2, '0') || '-'
      || lpad(split_part(kept_chars, '/', 2), 2, '0') AS DATE) END,
    DATE '1900-01-01') AS birth_date
FROM (
  SELECT raw_text, regexp_replace(substr(raw_text, 1, 100), '[^0-9/-]', '', 'g') AS kept_chars
  FROM (SELECT birth_date AS raw_text FROM retail_customers
        UNION SELECT birth_date FROM wholesale_customers)
)
