SELECT u.customer_id, u.full_name, d.birth_date,
       CASE WHEN u.city IS NULL THEN 'SIN CIUDAD' ELSE upper(trim(u.city, ' ')) END AS city,
       CASE WHEN u.state IS NULL THEN 'SIN ESTADO' ELSE upper(trim(u.state, ' ')) END AS state,
       CASE WHEN u.zipcode IS NULL THEN NULL
            WHEN regexp_full_match(trim(u.zipcode, ' '), '[0-9]{5}') THEN trim(u.zipcode, ' ')
            ELSE '00000' END AS zipcode,
       u.customer_type
FROM {{customer_union_by_source}} u
LEFT JOIN {{birth_date_cleaning}} d ON d.raw_text IS NOT DISTINCT FROM u.birth_date
