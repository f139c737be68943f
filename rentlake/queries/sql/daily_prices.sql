-- Each offer's lowest price per day. `offer` numbers the offers, and `day_no` the days of their website.
SELECT
    website, address, neighborhood, area, bedrooms, bathrooms, garage, run_date,
    min(price) AS price,
    dense_rank() OVER (ORDER BY website, address, neighborhood, area, bedrooms, bathrooms, garage) AS offer,
    dense_rank() OVER (PARTITION BY website ORDER BY run_date) AS day_no
FROM @priced_rows
GROUP BY website, address, neighborhood, area, bedrooms, bathrooms, garage, run_date
