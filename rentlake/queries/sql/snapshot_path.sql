SELECT DISTINCT
    website, run_date, concat('raw/', website, '/', run_date, '/', website, '-', run_date, '.parquet') AS path
FROM raw_listings
