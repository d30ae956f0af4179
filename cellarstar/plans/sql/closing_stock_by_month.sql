SELECT product_id, date_trunc('month', date_key)::DATE AS month,
       CAST(arg_max(quantity, (date_key, clock, quantity)) AS INTEGER) AS closing_quantity,
       count(*) AS readings
FROM {{stock_readings_typed}} WHERE quantity IS NOT NULL
GROUP BY product_id, date_trunc('month', date_key)
