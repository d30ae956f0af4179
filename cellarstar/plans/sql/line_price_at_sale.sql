SELECT u.billing_id, u.sale_time, u.product_id, u.quantity, u.source_system,
       i.price AS unit_price, u.quantity * i.price AS gross
FROM {{unified_billing_lines}} u
LEFT JOIN {{price_validity_intervals}} i
  ON i.product_id = u.product_id AND i.valid_from IS NOT NULL
 AND ((u.sale_time >= i.valid_from AND (i.valid_to IS NULL OR u.sale_time < i.valid_to))
      OR (u.sale_time IS NULL AND i.valid_to IS NULL))
