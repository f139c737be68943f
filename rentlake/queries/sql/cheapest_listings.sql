WITH candidates AS (
    SELECT
        run_date, city, address, neighborhood, area, bedrooms,
        price + CASE WHEN isfinite(condominium) AND condominium > 0 THEN condominium ELSE 0 END AS total_cost,
        min(row_id) AS row_id
    FROM @priced_rows
    WHERE bedrooms IS NOT NULL
    GROUP BY ALL
)
SELECT
    run_date, city, bedrooms,
    CAST(row_number() OVER (PARTITION BY run_date, city, bedrooms ORDER BY total_cost, row_id) AS INTEGER) AS place,
    row_id, total_cost
FROM candidates
QUALIFY place <= 5
