WITH c AS (
  SELECT customer_id, customer_key FROM (
    SELECT customer_id, customer_key,
           row_number() OVER (PARTITION BY customer_id ORDER BY customer_type NULLS LAST,
                              birth_date NULLS LAST, name NULLS LAST, customer_key) AS rn
    FROM {{dim_customer}} WHERE customer_key <> -1) WHERE rn = 1
), em AS (
  SELECT employee_id, employee_key FROM (
    SELECT employee_id, employee_key,
           row_number() OVER (PARTITION BY employee_id ORDER BY birth_date NULLS LAST,
                              hire_date NULLS LAST, name NULLS LAST, employee_key) AS rn
    FROM {{dim_employee}} WHERE employee_key <> -1) WHERE rn = 1
), keyed AS (
  SELECT e.*, w.product_key AS version_key
  FROM {{enriched_sales_lines}} e
  ASOF LEFT JOIN {{dim_product_winners}} w
    ON w.product_id = e.product_id AND e.sale_time >= w.valid_from
)
SELECT k.billing_id AS invoice_id, COALESCE(em.employee_key, -1) AS employee_key,
       k.age_band_id AS age_band_key, COALESCE(c.customer_key, -1) AS customer_key,
       CASE WHEN k.sale_time IS NULL THEN NULL ELSE k.version_key END AS product_key,
       COALESCE(CAST(k.sale_time AS DATE), DATE '1900-01-01') AS date_key, k.region,
       k.source_system, COALESCE(k.customer_age, 0) AS customer_age,
       COALESCE(k.employee_age, 0) AS employee_age,
       COALESCE(k.employee_tenure, 0) AS employee_tenure, k.litres, k.unit_price, k.quantity,
       k.gross, k.discount_rate, k.net
FROM keyed k
LEFT JOIN c ON c.customer_id = k.customer_id
LEFT JOIN em ON em.employee_id = k.employee_id
