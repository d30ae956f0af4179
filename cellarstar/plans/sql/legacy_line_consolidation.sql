SELECT billing_id, billing_date, customer_id, employee_id, product_id, region,
       CAST(sum(quantity) AS BIGINT) AS quantity, count(*) AS source_rows
FROM billing_legacy
GROUP BY billing_id, billing_date, customer_id, employee_id, product_id, region
