SELECT CAST(NULL AS VARCHAR) AS check_kind, CAST(NULL AS VARCHAR) AS table_name,
       CAST(NULL AS VARCHAR) AS column_name, CAST(NULL AS VARCHAR) AS value,
       CAST(NULL AS BIGINT) AS rows
WHERE false
