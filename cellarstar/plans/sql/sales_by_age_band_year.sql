SELECT f.age_band_key, b.label, CAST(year(f.date_key) AS INTEGER) AS year, count(*) AS lines,
       CAST(sum(f.quantity) AS BIGINT) AS quantity, sum(f.gross) AS gross, sum(f.net) AS net,
       avg(f.customer_age) AS avg_customer_age
FROM {{fact_sales_rows}} f LEFT JOIN {{dim_age_band}} b ON b.age_band_key = f.age_band_key
GROUP BY f.age_band_key, b.label, year(f.date_key)
