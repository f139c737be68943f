WITH daily AS (
    SELECT *, lead(run_date) OVER (PARTITION BY offer ORDER BY run_date) - run_date AS days_apart FROM @daily_prices
)
SELECT
    website, address, neighborhood, area, bedrooms, bathrooms, garage,
    run_date + later AS run_date, run_date AS seen_on, price,
    CASE
        WHEN later = 0 THEN 'seen'
        WHEN (website, run_date + later) IN (SELECT (website, run_date) FROM daily) THEN 'missing_offer'
        ELSE 'missing_snapshot'
    END AS origin
FROM daily, (VALUES (0), (1), (2)) AS steps(later)
WHERE later = 0 OR (later < days_apart AND days_apart <= 3)
