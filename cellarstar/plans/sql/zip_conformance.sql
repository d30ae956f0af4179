SELECT 'zip_regions' AS source_table, count(zipcode) AS non_null,
       count(*) FILTER (WHERE length(trim(zipcode, ' ')) = 5) AS five_chars,
       count(*) FILTER (WHERE regexp_full_match(trim(zipcode, ' '), '[0-9]{5}')) AS five_digits
FROM zip_regions
UNION ALL
SELECT 'retail_customers', count(zipcode),
       count(*) FILTER (WHERE length(trim(zipcode, ' ')) = 5),
       count(*) FILTER (WHERE regexp_full_match(trim(zipcode, ' '), '[0-9]{5}'))
FROM retail_customers
UNION ALL
SELECT 'wholesale_customers', count(zipcode),
       count(*) FILTER (WHERE length(trim(zipcode, ' ')) = 5),
       count(*) FILTER (WHERE regexp_full_match(trim(zipcode, ' '), '[0-9]{5}'))
FROM wholesale_customers
