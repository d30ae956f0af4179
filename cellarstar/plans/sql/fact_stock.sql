WITH r AS (
  SELECT s.date_key, s.product_id, s.quantity, w.product_key
  FROM (SELECT *, CAST(date_key AS TIMESTAMP) AS ts FROM {{stock_readings_typed}}) s
  ASOF LEFT JOIN {{dim_product_winners}} w ON w.product_id = s.product_id AND s.ts >= w.valid_from
)
SELECT CAST(row_number() OVER (ORDER BY date_key NULLS FIRST, product_id NULLS FIRST,
                                        product_key NULLS FIRST, quantity NULLS FIRST) AS BIGINT)
         AS stock_key,
       product_key, date_key, quantity, product_id
FROM r
