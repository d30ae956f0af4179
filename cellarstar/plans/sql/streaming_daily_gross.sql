SELECT CAST(sale_time AS DATE) AS sale_date, count(*) AS lines,
       CAST(sum(quantity) AS BIGINT) AS quantity, sum(gross) AS gross
FROM {{line_price_at_sale}}
WHERE source_system = 'Sis nuevo'
GROUP BY CAST(sale_time AS DATE)
