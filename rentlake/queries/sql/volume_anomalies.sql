WITH sizes AS (SELECT website, run_date, count(*) AS row_count FROM raw_listings GROUP BY ALL),
compared AS (
    SELECT *, median(row_count) OVER recent AS usual_rows
    FROM sizes
    WINDOW recent AS (PARTITION BY website ORDER BY run_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT
    *,
    CASE
        WHEN usual_rows IS NULL THEN 'first'
        WHEN row_count < 0.5 * usual_rows THEN 'low'
        WHEN row_count > 1.5 * usual_rows THEN 'high'
        ELSE 'normal'
    END AS verdict
FROM compared
