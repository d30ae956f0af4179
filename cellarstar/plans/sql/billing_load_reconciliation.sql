WITH raw AS (
  SELECT 'billing' AS source_table, NULL AS quantity,
         CASE WHEN billing_id IN (SELECT billing_id FROM billing_detail WHERE billing_id IS NOT NULL) THEN 'loaded' ELSE 'no lines' END AS outcome FROM billing
  UNION ALL
  SELECT 'billing_detail', quantity,
         CASE WHEN billing_id IN (SELECT billing_id FROM billing WHERE billing_id IS NOT NULL) THEN 'loaded' ELSE 'no header' END FROM billing_detail
  UNION ALL
  SELECT 'billing_legacy', quantity, CASE WHEN product_id IS NULL THEN 'no product' ELSE 'loaded' END FROM billing_legacy
), made AS (
  SELECT CASE source_system WHEN 'Sis nuevo' THEN 'billing_detail' ELSE 'billing_legacy' END AS source_table, 'loaded' AS outcome,
         count(*) AS fact_rows, CAST(sum(quantity) AS BIGINT) AS fact_quantity
  FROM {{unified_billing_lines}} GROUP BY 1
)
SELECT r.source_table, r.outcome, r.source_rows, r.source_quantity,
       CASE WHEN r.source_table <> 'billing' THEN COALESCE(m.fact_rows, 0) END AS fact_rows, m.fact_quantity
FROM (SELECT source_table, outcome, count(*) AS source_rows, CAST(sum(quantity) AS BIGINT) AS source_quantity FROM raw GROUP BY 1, 2) r
LEFT JOIN made m USING (source_table, outcome)
