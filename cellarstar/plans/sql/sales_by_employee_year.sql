SELECT f.employee_key, e.employee_id, e.name, CAST(year(f.date_key) AS INTEGER) AS year,
       count(*) AS lines, count(DISTINCT f.invoice_id) AS invoices, sum(f.gross) AS gross,
       sum(f.net) AS net
FROM {{fact_sales_rows}} f LEFT JOIN {{dim_employee}} e ON e.employee_key = f.employee_key
GROUP BY f.employee_key, e.employee_id, e.name, year(f.date_key)
