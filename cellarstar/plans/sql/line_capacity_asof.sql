WITH latest AS (
  SELECT product_id, arg_max(capacity_litres, price_date) AS cap
  FROM {{product_version_winners}} GROUP BY product_id
), caps AS (
  SELECT u.billing_id, u.sale_time, u.product_id, u.quantity, u.source_system,
         CAST(CASE WHEN u.sale_time IS NULL THEN COALESCE(l.cap, 0)
                   ELSE COALESCE(w.capacity_litres, 0) END AS DECIMAL(4,3)) AS unit_litres
  FROM {{unified_billing_lines}} u
  ASOF LEFT JOIN {{product_version_winners}} w
    ON w.product_id = u.product_id AND u.sale_time >= w.price_date
  LEFT JOIN latest l ON l.product_id = u.product_id
)
SELECT *, CAST(quantity * unit_litres AS DECIMAL(15,3)) AS litres FROM caps
