SELECT region, CAST(date_trunc('month', date_key) AS DATE) AS month, source_system,
       count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS quantity, sum(gross) AS gross,
       sum(net) AS net
FROM {{fact_sales_rows}} GROUP BY region, date_trunc('month', date_key), source_system
