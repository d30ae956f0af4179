SELECT DISTINCT customer_id, full_name, birth_date, city, state, zipcode, 'Retail' AS customer_type
FROM retail_customers
UNION
SELECT DISTINCT customer_id, full_name, birth_date, city, state, zipcode, 'Wholesale'
FROM wholesale_customers
