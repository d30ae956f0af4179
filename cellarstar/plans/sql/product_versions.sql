SELECT p.product_id, p.price_date, p.price, c.product_name, c.volume, c.category, c.is_diet,
       c.capacity_litres
FROM prices p LEFT JOIN (SELECT DISTINCT ON (product_id) * FROM {{product_line_classification}} WHERE product_id IS NOT NULL
       ORDER BY product_id, product_name NULLS LAST, volume NULLS LAST) c ON c.product_id = p.product_id
