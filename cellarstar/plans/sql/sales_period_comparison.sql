WITH sold AS (SELECT category, month, coalesce(net, 0) AS net FROM {{sales_by_product_line_month}} WHERE month <> DATE '1900-01-01'),
     months AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM sold),
     filled AS (SELECT c.category, m.month, coalesce(s.net, 0) AS net
                FROM (SELECT DISTINCT category FROM sold) c CROSS JOIN months m
                LEFT JOIN sold s ON s.category IS NOT DISTINCT FROM c.category AND s.month = m.month),
     total AS (SELECT f.category, f.month, f.net,
                      (SELECT sum(g.net) FROM filled g WHERE g.category IS NOT DISTINCT FROM f.category AND g.month <= f.month AND year(g.month) = year(f.month)) AS ytd,
                      (SELECT sum(g.net) FROM filled g WHERE g.category IS NOT DISTINCT FROM f.category AND g.month = f.month - INTERVAL 12 MONTH) AS last_year,
                      (SELECT sum(g.net) FROM filled g WHERE g.category IS NOT DISTINCT FROM f.category AND g.month <= f.month AND g.month > f.month - INTERVAL 12 MONTH) AS twelve
               FROM filled f)
SELECT category, month, net, ytd AS net_year_to_date, last_year AS net_same_month_last_year,
       CASE WHEN month - INTERVAL 11 MONTH >= (SELECT min(month) FROM months) THEN twelve END AS net_last_12_months
FROM total
