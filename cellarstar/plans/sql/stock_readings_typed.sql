SELECT CAST(strptime(substr(reading_time, 1, 10), '%m/%d/%Y') AS DATE) AS date_key,
       CAST(NULLIF(trim(product_code, ' '), '') AS BIGINT) AS product_id,
       CAST(NULLIF(trim(quantity, ' '), '') AS INTEGER) AS quantity,
       (CAST(regexp_extract(reading_time, ' ([0-9]+):([0-9]+):([0-9]+) ([ap])', 1) AS INTEGER) % 12
        + CASE WHEN regexp_extract(reading_time, ' ([0-9]+):([0-9]+):([0-9]+) ([ap])', 4) = 'p'
               THEN 12 ELSE 0 END) * 3600
       + CAST(regexp_extract(reading_time, ' ([0-9]+):([0-9]+):([0-9]+) ([ap])', 2) AS INTEGER) * 60
       + CAST(regexp_extract(reading_time, ' ([0-9]+):([0-9]+):([0-9]+) ([ap])', 3) AS INTEGER)
         AS clock
FROM stock_readings
