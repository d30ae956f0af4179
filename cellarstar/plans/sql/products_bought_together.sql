WITH sold AS (SELECT DISTINCT billing_id, product_id FROM {{unified_billing_lines}} WHERE billing_id IS NOT NULL AND product_id IS NOT NULL AND quantity > 0),
     single AS (SELECT product_id, count(*) AS n FROM sold GROUP BY product_id)
SELECT p.*, a.n AS invoices_a, b.n AS invoices_b,
       CAST(p.invoices_both * (SELECT count(DISTINCT billing_id) FROM sold) AS DOUBLE) / (a.n * b.n) AS lift
FROM (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS invoices_both
      FROM sold x JOIN sold y ON x.billing_id = y.billing_id AND x.product_id < y.product_id GROUP BY ALL) p
JOIN single a ON a.product_id = p.product_a JOIN single b ON b.product_id = p.product_b
