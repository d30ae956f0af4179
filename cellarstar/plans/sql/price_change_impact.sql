SELECT c.product_id, c.changed_at, c.old_price, c.new_price,
       CAST(COALESCE(SUM(l.quantity) FILTER (l.sale_time < c.changed_at), 0) AS BIGINT) AS units_before,
       CAST(COALESCE(SUM(l.quantity) FILTER (l.sale_time >= c.changed_at), 0) AS BIGINT) AS units_after,
       CAST(COALESCE(SUM(l.gross) FILTER (l.sale_time < c.changed_at), 0) AS DOUBLE) AS gross_before,
       CAST(COALESCE(SUM(l.gross) FILTER (l.sale_time >= c.changed_at), 0) AS DOUBLE) AS gross_after
FROM (SELECT product_id, valid_from AS changed_at, price AS new_price,
             LAG(price) OVER (PARTITION BY product_id ORDER BY valid_from) AS old_price
      FROM {{price_validity_intervals}} WHERE valid_from IS NOT NULL AND price IS NOT NULL) c
LEFT JOIN {{line_price_at_sale}} l
  ON l.product_id = c.product_id AND l.sale_time >= c.changed_at - INTERVAL 90 DAY
 AND l.sale_time < c.changed_at + INTERVAL 90 DAY
WHERE c.old_price <> c.new_price
GROUP BY ALL
