SELECT attribute, trim(raw, ' ') AS value, count(*) AS zips, count(DISTINCT raw) AS raw_spellings
FROM (SELECT 'region' AS attribute, region AS raw FROM zip_regions
      UNION ALL SELECT 'state', state FROM zip_regions
      UNION ALL SELECT 'city', city FROM zip_regions)
GROUP BY attribute, trim(raw, ' ')
