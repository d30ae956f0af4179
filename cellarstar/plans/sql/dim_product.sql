SELECT CAST(row_number() OVER (ORDER BY product_id NULLS FIRST, price_date NULLS FIRST,
                                        price NULLS FIRST, product_name NULLS FIRST,
                                        volume NULLS FIRST) + 9 AS BIGINT) AS product_key,
       product_id, category, product_name AS description, volume AS package,
       capacity_litres AS litres, price, price_date AS valid_from, is_diet
FROM {{product_versions}}
