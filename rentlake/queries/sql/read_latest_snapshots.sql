SELECT *, CAST(max(run_date) OVER () - run_date AS INTEGER) AS days_behind
FROM raw_listings
QUALIFY run_date = max(run_date) OVER (PARTITION BY website)
