WITH bought AS (
  SELECT *, CAST(date_trunc('month', min(sale_time) OVER (PARTITION BY customer_id)) AS DATE) AS cohort_month
  FROM {{enriched_sales_lines}} WHERE sale_time IS NOT NULL AND customer_id IS NOT NULL
)
SELECT b.cohort_month, CAST(year(b.sale_time) AS INTEGER) AS sale_year, any_value(c.customers) AS customers,
       count(DISTINCT b.customer_id) AS active_customers, count(*) AS lines, sum(b.net) AS net
FROM bought b JOIN (SELECT cohort_month, count(DISTINCT customer_id) AS customers FROM bought GROUP BY 1) c USING (cohort_month)
GROUP BY 1, 2
