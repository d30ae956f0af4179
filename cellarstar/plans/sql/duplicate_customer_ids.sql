SELECT customer_id, count(*) AS rows,
       count(*) FILTER (WHERE customer_type = 'Retail') AS retail_rows,
       count(*) FILTER (WHERE customer_type = 'Wholesale') AS wholesale_rows
FROM {{customer_union_by_source}}
GROUP BY customer_id HAVING count(*) > 1
