WITH calendar AS (
    SELECT CAST(unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY)) AS DATE) AS run_date
    FROM raw_listings
),
expected AS (SELECT * FROM (SELECT DISTINCT website FROM raw_listings), calendar),
sizes AS (SELECT website, run_date, count(*) AS size FROM raw_listings GROUP BY ALL)
SELECT
    website,
    run_date,
    concat('raw/', website, '/', run_date, '/', website, '-', run_date, '.parquet') AS raw_path,
    concat('processed/', website, '/', run_date, '/', website, '-', run_date, '.parquet') AS processed_path,
    coalesce(size, 0) AS row_count,
    size IS NULL AS missing,
    max(run_date) FILTER (size > 0) OVER (PARTITION BY website ORDER BY run_date) AS last_available
FROM expected LEFT JOIN sizes USING (website, run_date)
