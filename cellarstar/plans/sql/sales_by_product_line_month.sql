SELECT p.category, CAST(date_trunc('month', f.date_key) AS DATE) AS month, count(*) AS lines,
       CAST(sum(f.quantity) AS BIGINT) AS quantity, CAST(sum(f.litres) AS DECIMAL(25,3)) AS litres,
       sum(f.gross) AS gross, sum(f.net) AS net
FROM {{fact_sales_rows}} f LEFT JOIN {{dim_product}} p ON p.product_key = f.product_key
GROUP BY p.category, date_trunc('month', f.date_key)
