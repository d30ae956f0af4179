SELECT billing_id,
       count(*) FILTER (WHERE source_system = 'Sis nuevo') AS current_lines,
       count(*) FILTER (WHERE source_system = 'Sis antiguo') AS legacy_lines,
       min(sale_time) FILTER (WHERE source_system = 'Sis nuevo') AS current_first_sale,
       min(sale_time) FILTER (WHERE source_system = 'Sis antiguo') AS legacy_first_sale
FROM {{unified_billing_lines}} GROUP BY billing_id
HAVING count(*) FILTER (WHERE source_system = 'Sis nuevo') > 0
   AND count(*) FILTER (WHERE source_system = 'Sis antiguo') > 0
