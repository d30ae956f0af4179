SELECT product_id, price_date, price, capacity_litres FROM (
  SELECT product_id, price_date, price, capacity_litres,
         row_number() OVER (PARTITION BY product_id, price_date
                            ORDER BY price DESC NULLS LAST, product_name ASC NULLS FIRST,
                                     volume ASC NULLS FIRST) AS rn
  FROM {{product_versions}} WHERE price_date IS NOT NULL)
WHERE rn = 1
