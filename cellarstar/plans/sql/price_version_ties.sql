SELECT product_id, price_date, count(*) AS rows, count(DISTINCT price) AS distinct_prices,
       max(price) AS max_price, min(price) AS min_price
FROM prices GROUP BY product_id, price_date HAVING count(*) > 1
