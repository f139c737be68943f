WITH offers AS (
    SELECT website, bedrooms, min(run_date) AS first_seen, max(run_date) AS last_seen
    FROM raw_listings
    GROUP BY website, address, neighborhood, area, bedrooms, bathrooms, garage
),
sites AS (SELECT website, min(run_date) AS first_day, max(run_date) AS last_day FROM raw_listings GROUP BY ALL),
durations AS (
    SELECT
        bedrooms,
        CAST(last_seen - first_seen + 1 AS INTEGER) AS days_listed,
        count(*) FILTER (last_day - last_seen >= 3) AS ended,
        count(*) FILTER (last_day - last_seen < 3) AS censored
    FROM offers JOIN sites USING (website)
    WHERE first_seen > first_day
    GROUP BY ALL
),
risks AS (
    SELECT *, CAST(sum(ended + censored) OVER (PARTITION BY bedrooms ORDER BY days_listed DESC) AS BIGINT) AS at_risk
    FROM durations
)
SELECT
    bedrooms, days_listed, at_risk, ended, censored,
    product(1 - ended / at_risk) OVER (PARTITION BY bedrooms ORDER BY days_listed) AS survival
FROM risks
