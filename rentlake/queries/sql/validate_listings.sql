SELECT
    row_id,
    website,
    run_date,
    concat_ws(
        ',',
        CASE WHEN price IS NULL OR NOT isfinite(price) OR price <= 0 THEN 'bad_price' END,
        CASE WHEN NOT isfinite(condominium) OR condominium < 0 THEN 'bad_condominium' END,
        CASE WHEN address IS NULL OR neighborhood IS NULL THEN 'null_text' END,
        CASE
            WHEN regexp_matches(address, '^[\s\v\x85\p{Z}]|[\s\v\x85\p{Z}]$')
                OR regexp_matches(neighborhood, '^[\s\v\x85\p{Z}]|[\s\v\x85\p{Z}]$')
            THEN 'untrimmed_text'
        END,
        CASE WHEN area <= 0 THEN 'bad_area' END,
        CASE WHEN bathrooms IS NULL OR bedrooms < 0 OR bathrooms < 0 OR garage < 0 THEN 'bad_count' END
    ) AS reasons
FROM raw_listings
WHERE reasons <> ''
