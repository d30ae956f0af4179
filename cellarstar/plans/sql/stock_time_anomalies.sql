WITH s AS (
  SELECT CAST(NULLIF(trim(product_code, ' '), '') AS BIGINT) AS product_id, product_code,
         reading_time, quantity,
         regexp_extract(reading_time, ' [0-9]+:([0-9]+):([0-9]+)', 1) = '60' AS m60,
         regexp_extract(reading_time, ' [0-9]+:([0-9]+):([0-9]+)', 2) = '60' AS s60,
         (quantity IS NULL OR trim(quantity, ' ') = '') AS blank
  FROM stock_readings
), dup AS (
  SELECT product_id, CAST(sum(k - 1) AS BIGINT) AS repeated_rows FROM (
    SELECT product_id, count(*) AS k FROM s GROUP BY product_id, product_code, reading_time, quantity)
  GROUP BY product_id
)
SELECT s.product_id, count(*) AS readings, count(*) FILTER (WHERE m60) AS minute_60,
       count(*) FILTER (WHERE s60) AS second_60, count(*) FILTER (WHERE blank) AS blank_quantity,
       any_value(d.repeated_rows) AS repeated_rows
FROM s LEFT JOIN dup d ON d.product_id IS NOT DISTINCT FROM s.product_id
GROUP BY s.product_id
