WITH closing AS (
  SELECT product_id, month, closing_quantity FROM {{closing_stock_by_month}} WHERE product_id IS NOT NULL AND month IS NOT NULL
), sold AS (
  SELECT product_id, CAST(date_trunc('month', sale_time) AS DATE) AS month, sum(quantity) AS units, sum(litres) AS litres
  FROM {{line_capacity_asof}} WHERE sale_time IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2
)
SELECT product_id, month, closing_quantity, CAST(COALESCE(units, 0) AS BIGINT) AS units_sold,
       CAST(COALESCE(litres, 0) AS DECIMAL(25,3)) AS litres_sold
FROM closing FULL OUTER JOIN sold USING (product_id, month)
