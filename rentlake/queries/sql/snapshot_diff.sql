WITH daily AS (SELECT * FROM @daily_prices),
offers AS (SELECT DISTINCT * EXCLUDE (run_date, price, day_no) FROM daily),
calendar AS (SELECT DISTINCT website, run_date, day_no FROM daily),
compared AS (
    SELECT *
    FROM (SELECT offer, day_no + 1 AS day_no, price AS old_price FROM daily)
    FULL JOIN (SELECT offer, day_no, price AS new_price FROM daily) USING (offer, day_no)
)
SELECT
    website, address, neighborhood, area, bedrooms, bathrooms, garage, run_date, previous_date,
    CASE WHEN old_price IS NULL THEN 'added' WHEN new_price IS NULL THEN 'removed' ELSE 'repriced' END AS change_type,
    old_price, new_price
FROM compared
JOIN offers USING (offer)
JOIN calendar USING (website, day_no)
JOIN (SELECT website, run_date AS previous_date, day_no + 1 AS day_no FROM calendar) USING (website, day_no)
WHERE old_price IS DISTINCT FROM new_price
