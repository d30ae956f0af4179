SELECT 'dim_geography' AS table_name, (SELECT count(*) FROM zip_regions) AS row_count
UNION ALL SELECT 'dim_customer', (SELECT count(*) + 1 FROM {{customer_master}})
UNION ALL SELECT 'dim_employee', (SELECT count(*) + 1 FROM {{employee_master}})
UNION ALL SELECT 'dim_age_band', 6
UNION ALL SELECT 'dim_product', (SELECT count(*) FROM {{product_versions}})
UNION ALL SELECT 'dim_calendar', (SELECT count(*) FROM {{dim_calendar}})
UNION ALL SELECT 'fact_sales', (SELECT count(*) FROM {{unified_billing_lines}})
UNION ALL SELECT 'fact_stock', (SELECT count(*) FROM stock_readings)
