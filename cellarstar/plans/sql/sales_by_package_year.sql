SELECT p.package, p.is_diet, CAST(year(f.date_key) AS INTEGER) AS year, count(*) AS lines,
       CAST(sum(f.quantity) AS BIGINT) AS quantity, CAST(sum(f.litres) AS DECIMAL(25,3)) AS litres,
       sum(f.net) AS net
FROM {{fact_sales_rows}} f LEFT JOIN {{dim_product}} p ON p.product_key = f.product_key
GROUP BY p.package, p.is_diet, year(f.date_key)
