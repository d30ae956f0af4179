WITH geo AS (
  SELECT zipcode, min(geography_key) AS geography_key FROM {{dim_geography}}
  WHERE zipcode IS NOT NULL GROUP BY zipcode
), r AS (
  SELECT m.customer_id, g.geography_key, m.full_name AS name, m.customer_type, m.birth_date
  FROM {{customer_master}} m LEFT JOIN geo g ON g.zipcode = m.zipcode
)
SELECT CAST(row_number() OVER (ORDER BY customer_id NULLS FIRST, customer_type NULLS FIRST,
                                        name NULLS FIRST, birth_date NULLS FIRST,
                                        geography_key NULLS FIRST) + 9 AS BIGINT) AS customer_key,
       customer_id, geography_key, name, customer_type, birth_date
FROM r
UNION ALL
SELECT -1, -1, NULL, 'Cliente Desconocido', 'Desconocido', NULL
