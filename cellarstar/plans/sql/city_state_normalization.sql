SELECT 'city' AS field, raw AS raw_value,
       CASE WHEN raw IS NULL THEN 'SIN CIUDAD' ELSE upper(trim(raw, ' ')) END AS clean_value
FROM (SELECT city AS raw FROM retail_customers UNION SELECT city FROM wholesale_customers)
UNION ALL
SELECT 'state', raw, CASE WHEN raw IS NULL THEN 'SIN ESTADO' ELSE upper(trim(raw, ' ')) END
FROM (SELECT state AS raw FROM retail_customers UNION SELECT state FROM wholesale_customers)
