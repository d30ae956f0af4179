WITH b AS (SELECT DISTINCT customer_id FROM {{unified_billing_lines}} WHERE customer_id IS NOT NULL),
     m AS (SELECT DISTINCT customer_id FROM {{customer_master}} WHERE customer_id IS NOT NULL)
SELECT (SELECT count(*) FROM b) AS billing_customers,
       (SELECT count(*) FROM m) AS master_customers,
       (SELECT count(*) FROM b WHERE customer_id NOT IN (SELECT customer_id FROM m)) AS billing_only,
       (SELECT count(*) FROM m WHERE customer_id NOT IN (SELECT customer_id FROM b)) AS master_only
