SELECT * REPLACE (
    regexp_replace(website, '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g') AS website,
    regexp_replace(search_url, '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g') AS search_url,
    regexp_replace(address, '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g') AS address,
    regexp_replace(neighborhood, '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g') AS neighborhood
)
FROM raw_listings
