SELECT billing_id, CAST(sum(CAST(gross AS DECIMAL(38,9))) AS DOUBLE) AS invoice_gross,
       count(*) AS lines, count(gross) AS priced_lines
FROM {{line_price_at_sale}} GROUP BY billing_id
