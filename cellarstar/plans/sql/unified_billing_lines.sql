SELECT d.billing_id, b.billing_date AS sale_time, b.customer_id, b.employee_id, d.product_id,
       CAST(d.quantity AS INTEGER) AS quantity, b.region, 'Sis nuevo' AS source_system
FROM billing_detail d JOIN billing b ON b.billing_id = d.billing_id
UNION ALL
SELECT billing_id, billing_date, customer_id, employee_id, product_id,
       CAST(SUM(quantity) AS INTEGER), region, 'Sis antiguo'
FROM billing_legacy
WHERE product_id IS NOT NULL
GROUP BY billing_id, billing_date, customer_id, employee_id, product_id, region
