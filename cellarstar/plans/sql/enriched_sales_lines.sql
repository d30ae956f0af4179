WITH versions AS (
  SELECT product_id, price_date, price, capacity_litres,
         row_number() OVER (PARTITION BY product_id, price_date
                            ORDER BY price DESC NULLS LAST, product_name ASC NULLS FIRST,
                                     volume ASC NULLS FIRST) AS rn
  FROM {{product_versions}} WHERE price_date IS NOT NULL
), winners AS (
  SELECT product_id, price_date, capacity_litres FROM versions WHERE rn = 1
), latest AS (
  SELECT product_id, arg_max(capacity_litres, price_date) AS cap FROM winners GROUP BY product_id
), priced AS (
  SELECT u.*, i.price AS unit_price, u.quantity * i.price AS gross,
         CASE WHEN u.sale_time IS NULL THEN COALESCE(l.cap, 0) ELSE COALESCE(w.capacity_litres, 0) END
           AS unit_litres
  FROM {{unified_billing_lines}} u
  ASOF LEFT JOIN winners w ON w.product_id = u.product_id AND u.sale_time >= w.price_date
  LEFT JOIN latest l ON l.product_id = u.product_id
  LEFT JOIN {{price_validity_intervals}} i
    ON i.product_id = u.product_id AND i.valid_from IS NOT NULL
   AND ((u.sale_time >= i.valid_from AND (i.valid_to IS NULL OR u.sale_time < i.valid_to))
        OR (u.sale_time IS NULL AND i.valid_to IS NULL))
), cust AS (
  SELECT customer_id, birth_date FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY customer_type NULLS LAST,
                                 birth_date NULLS LAST, full_name NULLS LAST) AS rn
    FROM {{customer_master}} WHERE customer_id IS NOT NULL) WHERE rn = 1
), emp AS (
  SELECT employee_id, birth_date, hire_date FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY birth_date NULLS LAST,
                                 hire_date NULLS LAST, full_name NULLS LAST) AS rn
    FROM {{employee_master}}) WHERE rn = 1
), aged AS (
  SELECT p.*,
         CAST(floor((CAST(p.sale_time AS DATE) - c.birth_date) / 365.25) AS INTEGER) AS customer_age,
         CAST(floor((CAST(p.sale_time AS DATE) - e.birth_date) / 365.25) AS INTEGER) AS employee_age,
         CAST(floor((CAST(p.sale_time AS DATE) - e.hire_date) / 365.25) AS INTEGER) AS employee_tenure,
         CAST(sum(CAST(p.gross AS DECIMAL(38,9))) OVER (PARTITION BY p.billing_id) AS DOUBLE)
           AS invoice_gross
  FROM priced p LEFT JOIN cust c ON c.customer_id = p.customer_id
  LEFT JOIN emp e ON e.employee_id = p.employee_id
), banded AS (
  SELECT a.*,
         CASE WHEN customer_age BETWEEN 0 AND 12 THEN 1 WHEN customer_age BETWEEN 13 AND 19 THEN 2
              WHEN customer_age BETWEEN 20 AND 39 THEN 3 WHEN customer_age BETWEEN 40 AND 65 THEN 4
              WHEN customer_age = 66 THEN 5 WHEN customer_age BETWEEN 67 AND 120 THEN 6 END
           AS age_band_id,
         COALESCE((SELECT d.percentage FROM discounts d
                   WHERE d.valid_from <= a.sale_time
                     AND (d.valid_until IS NULL OR a.sale_time <= d.valid_until)
                     AND a.invoice_gross >= d.total_billing
                   ORDER BY d.total_billing DESC, d.percentage DESC NULLS LAST, d.discount_id DESC
                   LIMIT 1), 0) / 100.0 AS discount_rate
  FROM aged a
)
SELECT billing_id, sale_time, customer_id, employee_id, product_id, quantity, region,
       source_system, unit_price, gross, customer_age, employee_age, employee_tenure, age_band_id,
       CAST(quantity * unit_litres AS DECIMAL(15,3)) AS litres, invoice_gross,
       CAST(discount_rate AS DOUBLE) AS discount_rate, gross * (1 - discount_rate) AS net
FROM banded
