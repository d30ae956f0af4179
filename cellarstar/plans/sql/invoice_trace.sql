SELECT * FROM {{enriched_sales_lines}}
WHERE billing_id = COALESCE(
  (SELECT min(billing_id) FROM (
     SELECT billing_id FROM {{unified_billing_lines}} WHERE billing_id IS NOT NULL
     GROUP BY billing_id HAVING count(DISTINCT source_system) = 2)),
  (SELECT min(billing_id) FROM {{unified_billing_lines}}))
