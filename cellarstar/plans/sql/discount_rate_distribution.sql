SELECT source_system, discount_rate, count(*) AS lines, sum(gross) AS gross, sum(net) AS net
FROM {{enriched_sales_lines}} GROUP BY source_system, discount_rate
