SELECT row_id, website, run_date, price, condominium, address, neighborhood, area, bedrooms, bathrooms, garage
FROM raw_listings
WHERE price IS NOT NULL
    AND area IS NOT NULL
    AND regexp_matches(address, '[^\s\v\x85\p{Z}]')
    AND regexp_matches(neighborhood, '[^\s\v\x85\p{Z}]')
