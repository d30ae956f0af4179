WITH inv AS (
  SELECT DISTINCT l.billing_id, l.sale_time, t.invoice_gross
  FROM {{unified_billing_lines}} l
  JOIN {{invoice_gross_totals}} t ON t.billing_id IS NOT DISTINCT FROM l.billing_id
  WHERE l.sale_time IS NOT NULL
), ranked AS (
  SELECT i.billing_id, i.sale_time, i.invoice_gross, d.discount_id, d.percentage,
         row_number() OVER (PARTITION BY i.billing_id, i.sale_time
                            ORDER BY d.total_billing DESC, d.percentage DESC NULLS LAST,
                                     d.discount_id DESC) AS rn
  FROM inv i LEFT JOIN discounts d
    ON d.valid_from <= i.sale_time AND (d.valid_until IS NULL OR i.sale_time <= d.valid_until)
   AND i.invoice_gross >= d.total_billing
)
SELECT billing_id, sale_time, invoice_gross, discount_id, percentage,
       COALESCE(percentage / 100.0, 0.0)::DOUBLE AS discount_rate
FROM ranked WHERE rn = 1
