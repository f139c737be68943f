SELECT
    CAST(3 - grouping(week_start) - grouping(city) - grouping(bedrooms) AS INTEGER) AS detail,
    week_start,
    city,
    bedrooms,
    count(*) AS listings,
    count(DISTINCT (website, address, neighborhood, area, bedrooms, bathrooms, garage)) AS offers,
    avg(price) AS mean_price,
    median(price) AS median_price
FROM @priced_rows
GROUP BY ROLLUP (week_start, city, bedrooms)
HAVING count(*) > 0
