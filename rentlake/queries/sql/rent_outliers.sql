WITH rents AS (
    SELECT row_id, run_date, neighborhood, price / area AS price_m2 FROM @priced_rows WHERE area > 0
),
quartiles AS (
    SELECT run_date, neighborhood, quantile_cont(price_m2, 0.25) AS q1, quantile_cont(price_m2, 0.75) AS q3
    FROM rents
    GROUP BY ALL
    HAVING count(*) >= 8
)
SELECT
    *,
    CASE
        WHEN price_m2 < q1 - 3 * (q3 - q1) - 0.000001 THEN 'low'
        WHEN price_m2 > q3 + 3 * (q3 - q1) + 0.000001 THEN 'high'
    END AS side
FROM rents JOIN quartiles USING (run_date, neighborhood)
WHERE side IS NOT NULL
