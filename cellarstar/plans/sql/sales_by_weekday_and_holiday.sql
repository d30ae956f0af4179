SELECT c.day_name, c.is_holiday, count(*) AS lines, count(DISTINCT f.date_key) AS days,
       sum(f.gross) AS gross, sum(f.net) AS net
FROM {{fact_sales_rows}} f LEFT JOIN {{dim_calendar}} c ON c.date_key = f.date_key
GROUP BY c.day_name, c.is_holiday
