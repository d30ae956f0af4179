SELECT * FROM {{customer_union_by_source}}
WHERE city IS NULL OR regexp_full_match(city, ' *')
