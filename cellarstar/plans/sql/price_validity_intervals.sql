SELECT product_id, price_date AS valid_from,
       CASE WHEN price_date IS NOT NULL THEN
         (SELECT min(q.price_date) FROM prices q
          WHERE q.product_id = i.product_id AND q.price_date > i.price_date) END AS valid_to,
       price, versions_at_instant
FROM (SELECT product_id, price_date, max(price) AS price, count(*) AS versions_at_instant
      FROM prices GROUP BY product_id, price_date) i
