WITH trimmed AS (
    SELECT * REPLACE (
        nullif(regexp_replace(address, '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g'), '') AS address,
        nullif(regexp_replace(neighborhood, '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g'), '') AS neighborhood
    )
    FROM raw_listings
)
SELECT *
FROM trimmed
WHERE coalesce(price, condominium, area, bedrooms, bathrooms, garage) IS NOT NULL
    OR coalesce(address, neighborhood) IS NOT NULL
