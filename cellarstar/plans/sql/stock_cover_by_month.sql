WITH closing AS (
  SELECT product_id, month, closing_quantity FROM {{closing_stock_by_month}}
  WHERE product_id IS NOT NULL AND month IS NOT NULL
), sold AS (
  SELECT product_id, CAST(date_trunc('month', sale_time) AS DATE) AS month,
         CAST(sum(quantity) AS BIGINT) AS units_sold, count(*) AS lines
  FROM {{unified_billing_lines}} WHERE sale_time IS NOT NULL AND product_id IS NOT NULL
  GROUP BY 1, 2
)
SELECT COALESCE(c.product_id, s.product_id) AS product_id, COALESCE(c.month, s.month) AS month,
       c.closing_quantity, COALESCE(s.units_sold, 0) AS units_sold, COALESCE(s.lines, 0) AS lines,
       CASE WHEN s.units_sold > 0 THEN c.closing_quantity / s.units_sold END AS cover_months
FROM closing c FULL OUTER JOIN sold s ON s.product_id = c.product_id AND s.month = c.month
