SELECT * FROM (VALUES
  ('dim_geography', 1, 'geography_key', 'bigint'),
  ('dim_geography', 2, 'zipcode', 'string'),
  ('dim_geography', 3, 'city', 'string'),
  ('dim_geography', 4, 'state', 'string'),
  ('dim_geography', 5, 'region', 'string'),
  ('dim_customer', 1, 'customer_key', 'bigint'),
  ('dim_customer', 2, 'customer_id', 'bigint'),
  ('dim_customer', 3, 'geography_key', 'bigint'),
  ('dim_customer', 4, 'name', 'string'),
  ('dim_customer', 5, 'customer_type', 'string'),
  ('dim_customer', 6, 'birth_date', 'date'),
  ('dim_employee', 1, 'employee_key', 'bigint'),
  ('dim_employee', 2, 'employee_id', 'bigint'),
  ('dim_employee', 3, 'name', 'string'),
  ('dim_employee', 4, 'gender', 'string'),
  ('dim_employee', 5, 'category', 'string'),
  ('dim_employee', 6, 'education', 'string'),
  ('dim_employee', 7, 'birth_date', 'date'),
  ('dim_employee', 8, 'hire_date', 'date'),
  ('dim_age_band', 1, 'age_band_key', 'int'),
  ('dim_age_band', 2, 'age_from', 'int'),
  ('dim_age_band', 3, 'age_to', 'int'),
  ('dim_age_band', 4, 'label', 'string'),
  ('dim_product', 1, 'product_key', 'bigint'),
  ('dim_product', 2, 'product_id', 'bigint'),
  ('dim_product', 3, 'category', 'string'),
  ('dim_product', 4, 'description', 'string'),
  ('dim_product', 5, 'package', 'string'),
  ('dim_product', 6, 'litres', 'decimal(4,3)'),
  ('dim_product', 7, 'price', 'double'),
  ('dim_product', 8, 'valid_from', 'timestamp_ntz'),
  ('dim_product', 9, 'is_diet', 'boolean'),
  ('dim_calendar', 1, 'date_key', 'date'),
  ('dim_calendar', 2, 'day', 'tinyint'),
  ('dim_calendar', 3, 'month', 'tinyint'),
  ('dim_calendar', 4, 'quarter', 'tinyint'),
  ('dim_calendar', 5, 'half', 'tinyint'),
  ('dim_calendar', 6, 'year', 'smallint'),
  ('dim_calendar', 7, 'is_holiday', 'boolean'),
  ('dim_calendar', 8, 'day_name', 'string'),
  ('dim_calendar', 9, 'month_name', 'string'),
  ('fact_sales', 1, 'sale_key', 'bigint'),
  ('fact_sales', 2, 'invoice_id', 'bigint'),
  ('fact_sales', 3, 'employee_key', 'bigint'),
  ('fact_sales', 4, 'age_band_key', 'int'),
  ('fact_sales', 5, 'customer_key', 'bigint'),
  ('fact_sales', 6, 'product_key', 'bigint'),
  ('fact_sales', 7, 'date_key', 'date'),
  ('fact_sales', 8, 'region', 'string'),
  ('fact_sales', 9, 'source_system', 'string'),
  ('fact_sales', 10, 'customer_age', 'int'),
  ('fact_sales', 11, 'employee_age', 'int'),
  ('fact_sales', 12, 'employee_tenure', 'int'),
  ('fact_sales', 13, 'litres', 'decimal(15,3)'),
  ('fact_sales', 14, 'unit_price', 'double'),
  ('fact_sales', 15, 'quantity', 'int'),
  ('fact_sales', 16, 'gross', 'double'),
  ('fact_sales', 17, 'discount_rate', 'double'),
  ('fact_sales', 18, 'net', 'double'),
  ('fact_stock', 1, 'stock_key', 'bigint'),
  ('fact_stock', 2, 'product_key', 'bigint'),
  ('fact_stock', 3, 'date_key', 'date'),
  ('fact_stock', 4, 'quantity', 'int'),
  ('fact_stock', 5, 'product_id', 'bigint')
) AS t(table_name, position, column_name, data_type)
