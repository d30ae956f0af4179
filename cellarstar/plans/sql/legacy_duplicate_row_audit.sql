SELECT billing_id, customer_id, employee_id, product_id, region, count(*) AS source_rows,
       count(DISTINCT billing_date) + CAST(bool_or(billing_date IS NULL) AS BIGINT) AS consolidated_lines,
       CAST(sum(quantity) AS BIGINT) AS quantity, min(quantity) AS min_quantity, max(quantity) AS max_quantity,
       min(billing_date) AS first_time, max(billing_date) AS last_time
FROM billing_legacy
GROUP BY billing_id, customer_id, employee_id, product_id, region
HAVING count(*) > 1
