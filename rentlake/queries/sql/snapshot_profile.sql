WITH cells (website, run_date, column_name, written, number) AS (
    SELECT website, run_date, 'price', CAST(price + 0 AS VARCHAR), price FROM raw_listings
    UNION ALL SELECT website, run_date, 'condominium', CAST(condominium + 0 AS VARCHAR), condominium FROM raw_listings
    UNION ALL SELECT website, run_date, 'address', address, NULL FROM raw_listings
    UNION ALL SELECT website, run_date, 'neighborhood', neighborhood, NULL FROM raw_listings
    UNION ALL SELECT website, run_date, 'area', CAST(area + 0 AS VARCHAR), area FROM raw_listings
    UNION ALL SELECT website, run_date, 'bedrooms', CAST(bedrooms + 0 AS VARCHAR), bedrooms FROM raw_listings
    UNION ALL SELECT website, run_date, 'bathrooms', CAST(bathrooms + 0 AS VARCHAR), bathrooms FROM raw_listings
    UNION ALL SELECT website, run_date, 'garage', CAST(garage + 0 AS VARCHAR), garage FROM raw_listings
)
SELECT
    website,
    run_date,
    column_name,
    count(*) AS row_count,
    count(*) - count(written) AS null_count,
    count(*) FILTER (NOT regexp_matches(written, '[^\s\v\x85\p{Z}]')) AS blank_count,
    count(DISTINCT written) AS distinct_count,
    min(number) FILTER (isfinite(number)) AS min_value,
    max(number) FILTER (isfinite(number)) AS max_value
FROM cells
GROUP BY ALL
