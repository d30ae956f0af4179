SELECT CAST(row_number() OVER (ORDER BY zipcode NULLS FIRST, city NULLS FIRST, state NULLS FIRST,
                                        region NULLS FIRST) + 9 AS BIGINT) AS geography_key,
       zipcode, city, state, region
FROM (SELECT trim(zipcode, ' ') AS zipcode, trim(city, ' ') AS city, trim(state, ' ') AS state,
             trim(region, ' ') AS region FROM zip_regions)
