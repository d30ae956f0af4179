SELECT city, count(*) AS customers, count(DISTINCT state) AS states
FROM {{customer_master}} GROUP BY city
