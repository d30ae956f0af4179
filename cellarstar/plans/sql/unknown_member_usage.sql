SELECT source_system, count(*) AS lines,
       count(*) FILTER (WHERE customer_key = -1) AS unknown_customer,
       count(*) FILTER (WHERE employee_key = -1) AS unknown_employee,
       count(*) FILTER (WHERE product_key IS NULL) AS no_product_key,
       count(*) FILTER (WHERE date_key = DATE '1900-01-01') AS undated,
       count(*) FILTER (WHERE age_band_key IS NULL) AS no_age_band
FROM {{fact_sales_rows}} GROUP BY source_system
