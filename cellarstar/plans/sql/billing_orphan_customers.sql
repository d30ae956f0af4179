SELECT customer_id, count(*) AS lines,
       count(*) FILTER (WHERE source_system = 'Sis nuevo') AS current_lines,
       count(*) FILTER (WHERE source_system = 'Sis antiguo') AS legacy_lines
FROM {{unified_billing_lines}} u
WHERE NOT EXISTS (SELECT 1 FROM {{customer_master}} m WHERE m.customer_id = u.customer_id)
GROUP BY customer_id
