-- The rows with a finite, positive price, once each, with their city and week.
SELECT DISTINCT
    *,
    coalesce(regexp_replace(string_split(neighborhood, ',')[-1], '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g'), '')
        AS city,
    CAST(date_trunc('week', run_date) AS DATE) AS week_start
FROM raw_listings
WHERE isfinite(price) AND price > 0
