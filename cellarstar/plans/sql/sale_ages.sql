SELECT billing_id, sale_time, customer_id, employee_id, product_id, source_system, customer_age,
       employee_age, employee_tenure, age_band_id
FROM {{enriched_sales_lines}}
