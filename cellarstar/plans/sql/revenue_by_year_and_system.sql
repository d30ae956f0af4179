SELECT CAST(year(sale_time) AS INTEGER) AS sale_year, source_system, count(*) AS lines,
       CAST(sum(quantity) AS BIGINT) AS quantity, sum(gross) AS gross, sum(net) AS net
FROM {{enriched_sales_lines}}
GROUP BY 1, 2
