WITH r AS (SELECT * FROM retail_customers WHERE customer_id IS NOT NULL),
     w AS (SELECT * FROM wholesale_customers WHERE customer_id IS NOT NULL),
     ids AS (SELECT customer_id FROM r INTERSECT SELECT customer_id FROM w),
     allrows AS (SELECT customer_id, full_name, birth_date, city, state, zipcode FROM r
                 UNION ALL SELECT customer_id, full_name, birth_date, city, state, zipcode FROM w)
SELECT i.customer_id,
       (SELECT count(*) FROM r WHERE r.customer_id = i.customer_id) AS retail_rows,
       (SELECT count(*) FROM w WHERE w.customer_id = i.customer_id) AS wholesale_rows,
       (SELECT count(*) FROM (SELECT DISTINCT full_name, birth_date, city, state, zipcode
                              FROM allrows a WHERE a.customer_id = i.customer_id)) = 1 AS same_values
FROM ids i
