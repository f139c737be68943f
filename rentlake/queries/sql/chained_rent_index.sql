WITH weekly AS (
    SELECT
        city,
        week_start,
        min(price) AS price,
        dense_rank() OVER (ORDER BY website, address, neighborhood, area, bedrooms, bathrooms, garage) AS offer
    FROM @priced_rows
    GROUP BY website, address, neighborhood, area, bedrooms, bathrooms, garage, city, week_start
),
links AS (
    SELECT
        this.city,
        this.week_start,
        count(earlier.price) AS matched_offers,
        coalesce(exp(avg(ln(this.price / earlier.price))), 1) AS link
    FROM weekly AS this
    LEFT JOIN weekly AS earlier ON earlier.offer = this.offer AND earlier.week_start = this.week_start - 7
    GROUP BY ALL
)
SELECT *, 100 * product(link) OVER (PARTITION BY city ORDER BY week_start) AS rent_index FROM links
