SELECT
    website, address, neighborhood, area, bedrooms, bathrooms, garage,
    min(run_date) AS first_seen,
    max(run_date) AS last_seen,
    arg_min(price, run_date) AS first_price,
    arg_max(price, run_date) AS last_price,
    count(*) AS days_seen,
    max(run_date) = max(max(run_date)) OVER (PARTITION BY website) AS active
FROM @daily_prices
GROUP BY website, address, neighborhood, area, bedrooms, bathrooms, garage
