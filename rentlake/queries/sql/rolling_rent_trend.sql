WITH rents AS (SELECT city, run_date, price / area AS price_m2 FROM @priced_rows WHERE area > 0),
windows AS (
    SELECT ends.city, ends.run_date, count(*) AS listings, median(price_m2) AS median_price_m2
    FROM (SELECT DISTINCT city, run_date FROM rents) AS ends
    JOIN rents ON rents.city = ends.city AND rents.run_date BETWEEN ends.run_date - 6 AND ends.run_date
    GROUP BY ALL
)
SELECT this.*, this.median_price_m2 / earlier.median_price_m2 AS week_ratio
FROM windows AS this
LEFT JOIN windows AS earlier ON earlier.city = this.city AND earlier.run_date = this.run_date - 7
