SELECT c.customer_type, CAST(year(f.date_key) AS INTEGER) AS year, count(*) AS lines,
       count(DISTINCT f.customer_key) AS customers, sum(f.gross) AS gross, sum(f.net) AS net
FROM {{fact_sales_rows}} f LEFT JOIN {{dim_customer}} c ON c.customer_key = f.customer_key
GROUP BY c.customer_type, year(f.date_key)
