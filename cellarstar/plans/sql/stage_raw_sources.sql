SELECT 'stg_billing' AS staging_table, count(*) AS source_rows, count(*) AS staged_rows FROM billing
UNION ALL
SELECT 'stg_billing_detail' AS staging_table, count(*) AS source_rows, count(*) AS staged_rows FROM billing_detail
UNION ALL
SELECT 'stg_billing_legacy' AS staging_table, count(*) AS source_rows, count(*) AS staged_rows FROM billing_legacy
UNION ALL
SELECT 'stg_prices' AS staging_table, count(*) AS source_rows, count(*) AS staged_rows FROM prices
UNION ALL
SELECT 'stg_discounts' AS staging_table, count(*) AS source_rows, count(*) AS staged_rows FROM discounts
UNION ALL
SELECT 'stg_retail_customers' AS staging_table, count(*) AS source_rows, count(*) AS staged_rows FROM retail_customers
UNION ALL
SELECT 'stg_wholesale_customers' AS staging_table, count(*) AS source_rows, count(*) AS staged_rows FROM wholesale_customers
UNION ALL
SELECT 'stg_employees' AS staging_table, count(*) AS source_rows, count(*) AS staged_rows FROM employees
UNION ALL
SELECT 'stg_zip_regions' AS staging_table, count(*) AS source_rows, count(*) AS staged_rows FROM zip_regions
UNION ALL
SELECT 'stg_products' AS staging_table, count(*) AS source_rows, count(*) AS staged_rows FROM products
UNION ALL
SELECT 'stg_stock_readings' AS staging_table, count(*) AS source_rows, count(*) AS staged_rows FROM stock_readings
UNION ALL
SELECT 'stg_holidays' AS staging_table, count(*) AS source_rows, count(*) AS staged_rows FROM holidays
