SELECT full_name, count(*) AS customers, count(DISTINCT customer_id) AS ids
FROM {{customer_master}} GROUP BY full_name
