SELECT * FROM zip_regions WHERE zipcode IS NULL OR length(trim(zipcode, ' ')) <> 5
