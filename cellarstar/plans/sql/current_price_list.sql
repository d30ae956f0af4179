WITH iv AS (SELECT * FROM {{price_validity_intervals}} WHERE valid_from IS NOT NULL),
cur AS (SELECT product_id, valid_from, price FROM iv WHERE valid_to IS NULL),
attrs AS (SELECT DISTINCT ON (product_id) * FROM {{product_line_classification}} WHERE product_id IS NOT NULL
       ORDER BY product_id, product_name NULLS LAST, volume NULLS LAST)
SELECT p.product_id, c.valid_from, c.price,
       (SELECT q.price FROM iv q WHERE q.product_id = p.product_id AND q.valid_to = c.valid_from)
         AS previous_price,
       a.product_name, a.category, a.capacity_litres
FROM (SELECT DISTINCT product_id FROM prices) p
LEFT JOIN cur c ON c.product_id = p.product_id
LEFT JOIN attrs a ON a.product_id = p.product_id
