SELECT customer_id, full_name, customer_type, 'no_comma' AS issue
FROM {{customer_union_by_source}} WHERE full_name IS NOT NULL AND NOT contains(full_name, ',')
UNION ALL
SELECT customer_id, full_name, customer_type, 'has_digit'
FROM {{customer_union_by_source}} WHERE regexp_matches(full_name, '[0-9]')
