WITH offers AS (
    SELECT min(row_id) AS offer_id, neighborhood, bedrooms, area, first(price ORDER BY run_date DESC, price) AS price
    FROM @priced_rows
    WHERE area > 0 AND bedrooms IS NOT NULL AND neighborhood <> ''
    GROUP BY website, address, neighborhood, area, bedrooms, bathrooms, garage
),
nearest AS (
    SELECT
        own.offer_id,
        other.offer_id AS other_id,
        other.price AS other_price,
        row_number() OVER (PARTITION BY own.offer_id ORDER BY abs(own.area - other.area), other.offer_id) AS place
    FROM offers AS own JOIN offers AS other USING (neighborhood, bedrooms)
    WHERE own.offer_id <> other.offer_id
    QUALIFY place <= 5
)
SELECT
    offer_id,
    price,
    CAST(count(other_id) AS INTEGER) AS comparables,
    arg_min(other_id, place) AS nearest_id,
    median(other_price) AS comparable_price
FROM offers LEFT JOIN nearest USING (offer_id)
GROUP BY ALL
