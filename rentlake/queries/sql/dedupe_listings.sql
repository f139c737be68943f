SELECT
    row_id, website, run_date, price, condominium, address, neighborhood, area, bedrooms, bathrooms, garage,
    count(*) OVER alike AS copies
FROM raw_listings
WINDOW alike AS (
    PARTITION BY
        website, run_date, price, condominium, area, bedrooms, bathrooms, garage,
        lower(trim(regexp_replace(address, '[\s\v\x85\p{Z}]+', ' ', 'g'))),
        lower(trim(regexp_replace(neighborhood, '[\s\v\x85\p{Z}]+', ' ', 'g')))
)
QUALIFY row_number() OVER (alike ORDER BY page_no, card_pos, row_id) = 1
