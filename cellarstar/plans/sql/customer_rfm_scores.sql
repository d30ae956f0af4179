SELECT customer_id, last_purchase, invoices, net,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY invoices) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY round(net, 4)) - 1) // count(*) OVER () AS INTEGER) AS monetary_score
FROM (SELECT customer_id, CAST(max(sale_time) AS DATE) AS last_purchase, count(DISTINCT billing_id) AS invoices, coalesce(sum(net), 0) AS net
      FROM {{enriched_sales_lines}} WHERE sale_time IS NOT NULL AND customer_id IS NOT NULL GROUP BY customer_id)
