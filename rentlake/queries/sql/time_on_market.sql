WITH gaps AS (
    SELECT
        *,
        run_date - lag(run_date) OVER (PARTITION BY offer ORDER BY run_date) AS gap,
        max(run_date) OVER (PARTITION BY website) - run_date AS days_ago
    FROM @daily_prices
),
numbered AS (
    SELECT *, 1 + count(*) FILTER (gap > 3) OVER (PARTITION BY offer ORDER BY run_date) AS spell FROM gaps
)
SELECT
    website, address, neighborhood, area, bedrooms, bathrooms, garage,
    CAST(spell AS INTEGER) AS spell_no,
    min(run_date) AS first_seen,
    max(run_date) AS last_seen,
    arg_min(price, run_date) AS first_price,
    arg_max(price, run_date) AS last_price,
    CAST(max(run_date) - min(run_date) + 1 AS INTEGER) AS days_listed,
    count(*) AS days_seen,
    min(days_ago) < 3 AS still_open
FROM numbered
GROUP BY ALL
