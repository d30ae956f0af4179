SELECT u.billing_id, u.sale_time, u.product_id, u.source_system,
       CASE WHEN u.sale_time IS NULL THEN NULL ELSE w.product_key END AS product_key
FROM {{unified_billing_lines}} u
ASOF LEFT JOIN {{dim_product_winners}} w
  ON w.product_id = u.product_id AND u.sale_time >= w.valid_from
