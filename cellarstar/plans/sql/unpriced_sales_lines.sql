SELECT source_system, reason, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS quantity
FROM (
  SELECT l.source_system, l.quantity,
         CASE WHEN l.product_id IS NULL THEN 'no_product'
              WHEN NOT EXISTS (SELECT 1 FROM prices p WHERE p.product_id = l.product_id)
                THEN 'no_price_list'
              WHEN l.sale_time IS NOT NULL AND NOT EXISTS (
                SELECT 1 FROM prices p WHERE p.product_id = l.product_id
                                        AND p.price_date <= l.sale_time)
                THEN 'before_first_price'
              ELSE 'null_price' END AS reason
  FROM {{line_price_at_sale}} l WHERE l.unit_price IS NULL)
GROUP BY source_system, reason
