SELECT
    website, address, neighborhood, area, bedrooms, bathrooms, garage, run_date,
    lag(run_date) OVER timeline AS previous_date,
    lag(price) OVER timeline AS old_price,
    price AS new_price
FROM @daily_prices
WINDOW timeline AS (PARTITION BY offer ORDER BY run_date)
QUALIFY 20 * new_price <= 19 * old_price
