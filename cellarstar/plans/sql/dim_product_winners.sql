SELECT product_id, valid_from, product_key FROM (
  SELECT product_id, valid_from, product_key,
         row_number() OVER (PARTITION BY product_id, valid_from
                            ORDER BY price DESC NULLS LAST, product_key) AS rn
  FROM {{dim_product}} WHERE valid_from IS NOT NULL)
WHERE rn = 1
