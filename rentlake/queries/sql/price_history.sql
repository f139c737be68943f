WITH daily AS (
    SELECT *, day_no - row_number() OVER (PARTITION BY offer, price ORDER BY day_no) AS island FROM @daily_prices
),
periods AS (
    SELECT * EXCLUDE (run_date, day_no), min(run_date) AS valid_from, max(day_no) + 1 AS end_no FROM daily GROUP BY ALL
)
SELECT
    website, address, neighborhood, area, bedrooms, bathrooms, garage, valid_from, valid_to, price,
    CAST(row_number() OVER (PARTITION BY offer ORDER BY valid_from) AS INTEGER) AS version_no
FROM periods
LEFT JOIN (SELECT DISTINCT website, day_no AS end_no, run_date AS valid_to FROM daily) USING (website, end_no)
