SELECT CAST(NULLIF(trim(product_code, ' '), '') AS BIGINT) AS product_id,
       trim(product_name, ' ') AS product_name, volume,
       CASE WHEN product_name IS NULL THEN NULL
            WHEN contains(lower(product_name), 'cola') THEN 'Cola'
            WHEN contains(lower(product_name), 'beer') THEN 'Beer'
            WHEN contains(lower(product_name), 'soda') THEN 'Soda'
            WHEN contains(lower(product_name), 'juice') THEN 'Juice'
            WHEN contains(lower(product_name), 'energy drink') THEN 'Energy drink'
            ELSE trim(product_name, ' ') END AS category,
       COALESCE(contains(lower(product_name), 'diet'), false) AS is_diet,
       CAST(CASE WHEN contains(lower(volume), '1 liter') THEN 1
                 WHEN contains(lower(volume), '2 liter') THEN 2
                 WHEN contains(lower(volume), '330') THEN 0.33
                 WHEN contains(lower(volume), '500') THEN 0.5
                 WHEN contains(lower(volume), '670') THEN 0.67
                 ELSE 0 END AS DECIMAL(4,3)) AS capacity_litres
FROM (SELECT DISTINCT product_code, product_name, volume FROM products)
