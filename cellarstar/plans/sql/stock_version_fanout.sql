WITH r AS (SELECT product_id, count(*) AS readings FROM {{stock_readings_typed}} GROUP BY product_id),
     v AS (SELECT product_id, count(*) AS versions FROM {{product_versions}} GROUP BY product_id)
SELECT r.product_id, r.readings, COALESCE(v.versions, 0) AS versions,
       r.readings * greatest(COALESCE(v.versions, 0), 1) AS joined_rows,
       r.readings * greatest(COALESCE(v.versions, 0), 1) - r.readings AS extra_rows
FROM r LEFT JOIN v ON v.product_id = r.product_id
