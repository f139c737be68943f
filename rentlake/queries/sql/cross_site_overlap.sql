WITH homes AS (
    SELECT website, address, neighborhood, area, bedrooms, min(price) AS price
    FROM @plain_rows
    WHERE isfinite(price) AND price > 0 AND regexp_matches(address, '[0-9]')
        AND neighborhood IS NOT NULL AND area IS NOT NULL AND bedrooms IS NOT NULL
    GROUP BY ALL
),
sized AS (SELECT *, count(*) OVER (PARTITION BY website) AS site_homes FROM homes)
SELECT
    a.website AS website_a,
    b.website AS website_b,
    count(*) AS shared_homes,
    count(*) / (max(a.site_homes) + max(b.site_homes) - count(*)) AS jaccard,
    count(*) FILTER (a.price > b.price) AS a_dearer,
    count(*) FILTER (b.price > a.price) AS b_dearer,
    exp(avg(ln(a.price / b.price))) AS price_ratio
FROM sized AS a JOIN sized AS b USING (address, neighborhood, area, bedrooms)
WHERE a.website < b.website
GROUP BY ALL
