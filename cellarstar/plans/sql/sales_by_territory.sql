SELECT g.region, g.state, CAST(year(f.date_key) AS INTEGER) AS year, count(*) AS lines,
       CAST(sum(f.quantity) AS BIGINT) AS quantity, CAST(sum(f.litres) AS DECIMAL(25,3)) AS litres,
       sum(f.gross) AS gross, sum(f.net) AS net
FROM {{fact_sales_rows}} f
LEFT JOIN {{dim_customer}} c ON c.customer_key = f.customer_key
LEFT JOIN {{dim_geography}} g ON g.geography_key = c.geography_key
GROUP BY g.region, g.state, year(f.date_key)
