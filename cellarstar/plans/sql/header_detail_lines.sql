SELECT d.billing_id, b.billing_date, b.customer_id, b.employee_id, b.region, b.branch_id,
       d.product_id, d.quantity
FROM billing_detail d JOIN billing b ON b.billing_id = d.billing_id
