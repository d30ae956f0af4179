SELECT raw AS raw_zipcode,
       CASE WHEN raw IS NULL THEN NULL
            WHEN regexp_full_match(trim(raw, ' '), '[0-9]{5}') THEN trim(raw, ' ')
            ELSE '00000' END AS zipcode,
       CASE WHEN raw IS NULL THEN NULL ELSE regexp_full_match(trim(raw, ' '), '[0-9]{5}') END
         AS is_valid
FROM (SELECT zipcode AS raw FROM retail_customers UNION SELECT zipcode FROM wholesale_customers)
