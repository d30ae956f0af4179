WITH years AS (
  SELECT DISTINCT year(sale_time) AS y FROM {{unified_billing_lines}} WHERE CAST(sale_time AS DATE) <> DATE '1900-01-01'
  UNION
  SELECT DISTINCT year(date_key) FROM {{stock_readings_typed}} WHERE date_key <> DATE '1900-01-01'
), days AS (
  SELECT CAST(unnest(generate_series(make_date(CAST(y AS BIGINT), 1, 1),
                                     make_date(CAST(y AS BIGINT), 12, 31), INTERVAL 1 DAY)) AS DATE)
           AS d
  FROM years
)
SELECT d AS date_key, CAST(day(d) AS TINYINT) AS day, CAST(month(d) AS TINYINT) AS month,
       CAST(quarter(d) AS TINYINT) AS quarter,
       CAST(CASE WHEN month(d) <= 6 THEN 1 ELSE 2 END AS TINYINT) AS half,
       CAST(year(d) AS SMALLINT) AS year,
       d IN (SELECT CAST(holiday_date AS DATE) FROM holidays WHERE holiday_date IS NOT NULL)
         AS is_holiday,
       dayname(d) AS day_name, monthname(d) AS month_name
FROM days WHERE d <> DATE '1900-01-01'
UNION ALL
SELECT DATE '1900-01-01', 1, 1, NULL, NULL, 1900, NULL, 'Desconocido', 'Desconocido'
