SELECT state, count(*) AS customers FROM {{customer_master}} GROUP BY state
