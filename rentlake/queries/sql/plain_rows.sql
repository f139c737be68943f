-- All rows, with address and neighborhood stripped and in lower case.
SELECT * REPLACE (
    lower(regexp_replace(address, '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g')) AS address,
    lower(regexp_replace(neighborhood, '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g')) AS neighborhood
)
FROM raw_listings
