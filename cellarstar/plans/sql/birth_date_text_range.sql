SELECT 'Retail' AS customer_type, min(birth_date) AS min_text, max(birth_date) AS max_text,
       count(birth_date) AS non_null, count(*) FILTER (WHERE birth_date IS NULL) AS nulls
FROM retail_customers
UNION ALL
SELECT 'Wholesale', min(birth_date), max(birth_date), count(birth_date),
       count(*) FILTER (WHERE birth_date IS NULL)
FROM wholesale_customers
