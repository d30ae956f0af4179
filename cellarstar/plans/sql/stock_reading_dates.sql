SELECT reading_time,
       CAST(strptime(substr(reading_time, 1, 10), '%m/%d/%Y') AS DATE) AS reading_date,
       CASE WHEN reading_time IS NULL THEN NULL
            ELSE COALESCE(regexp_extract(reading_time, ' [0-9]+:([0-9]+):([0-9]+)', 1) = '60'
                          OR regexp_extract(reading_time, ' [0-9]+:([0-9]+):([0-9]+)', 2) = '60',
                          false) END AS minute_or_second_60
FROM (SELECT DISTINCT reading_time FROM stock_readings)
