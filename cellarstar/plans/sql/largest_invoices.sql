SELECT CAST(row_number() OVER (ORDER BY net DESC, billing_id) AS INTEGER) AS rank, billing_id, net,
       gross, lines
FROM (SELECT billing_id, sum(net) AS net, sum(gross) AS gross, count(*) AS lines
      FROM {{enriched_sales_lines}} GROUP BY billing_id HAVING sum(net) IS NOT NULL)
ORDER BY net DESC, billing_id LIMIT 10
