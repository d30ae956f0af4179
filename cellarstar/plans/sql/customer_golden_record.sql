SELECT customer_id, full_name, birth_date, city, state, zipcode, customer_type, master_rows, in_retail, in_wholesale
FROM (SELECT *, count(*) OVER w AS master_rows, bool_or(customer_type = 'Retail') OVER w AS in_retail,
             bool_or(customer_type = 'Wholesale') OVER w AS in_wholesale,
             row_number() OVER (PARTITION BY customer_id ORDER BY
               CASE WHEN trim(full_name, ' ') <> '' THEN 1 ELSE 0 END + CASE WHEN birth_date <> DATE '1900-01-01' THEN 1 ELSE 0 END
               + CASE WHEN city NOT IN ('SIN CIUDAD', '') THEN 1 ELSE 0 END + CASE WHEN state NOT IN ('SIN ESTADO', '') THEN 1 ELSE 0 END
               + CASE WHEN zipcode <> '00000' THEN 1 ELSE 0 END DESC,
               customer_type NULLS LAST, birth_date NULLS LAST, full_name NULLS LAST, city NULLS LAST, state NULLS LAST, zipcode NULLS LAST) AS place
      FROM {{customer_master}} WHERE customer_id IS NOT NULL WINDOW w AS (PARTITION BY customer_id))
WHERE place = 1
