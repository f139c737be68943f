-- Every card with the listing columns by the default rules, and the reason if it is rejected.
WITH stripped AS (
    SELECT
        *,
        regexp_replace(address_text, '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g') AS address,
        regexp_replace(neighborhood_text, '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g') AS neighborhood,
        regexp_replace(features_text, '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g') AS features,
        regexp_extract(price_text, 'R\$[\s\v\x85\p{Z}]*([0-9]+\.*[0-9]+)', 1) AS price_written,
        regexp_extract(condominium_text, 'R\$[\s\v\x85\p{Z}]*([0-9]+\.*[0-9]+)', 1) AS condominium_written
    FROM card_texts
),
written AS (
    SELECT
        *,
        regexp_extract(features, '([0-9]+)[\s\v\x85\p{Z}]*m²', 1) AS area_written,
        regexp_extract(features, '([0-9]+)[\s\v\x85\p{Z}]*quarto', 1) AS bedrooms_written,
        regexp_extract(features, '([0-9]+)[\s\v\x85\p{Z}]*ban[^\n]', 1) AS bathrooms_written,
        regexp_extract(features, '([0-9]+)[\s\v\x85\p{Z}]*vaga', 1) AS garage_written
    FROM stripped
)
SELECT
    *,
    try_cast(replace(price_written, '.', '') AS DOUBLE) AS price,
    try_cast(replace(condominium_written, '.', '') AS DOUBLE) AS condominium,
    try_cast(area_written AS BIGINT) AS area,
    try_cast(bedrooms_written AS BIGINT) AS bedrooms,
    coalesce(try_cast(bathrooms_written AS BIGINT), 1) AS bathrooms,
    try_cast(garage_written AS BIGINT) AS garage,
    CASE
        WHEN price_text IS NULL THEN 'missing_price'
        WHEN condominium_text IS NULL THEN 'missing_condominium'
        WHEN address_text IS NULL THEN 'missing_address'
        WHEN neighborhood_text IS NULL THEN 'missing_neighborhood'
        WHEN features_text IS NULL THEN 'missing_features'
        WHEN price_written = '' THEN 'unparsable_price'
    END AS reason
FROM written
