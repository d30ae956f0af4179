SELECT product_id, date_key AS reading_date,
       CAST(arg_max(quantity, (clock, quantity)) AS INTEGER) AS closing_quantity,
       count(*) AS readings
FROM {{stock_readings_typed}} WHERE quantity IS NOT NULL
GROUP BY product_id, date_key
