SELECT
    run_date,
    neighborhood,
    count(*) AS listings,
    count(DISTINCT website) AS websites,
    quantile_cont(price, 0.25) AS p25_price,
    median(price) AS median_price,
    quantile_cont(price, 0.75) AS p75_price,
    median(price / nullif(area, 0)) FILTER (area > 0) AS median_price_m2,
    median(condominium) FILTER (isfinite(condominium)) AS median_condominium
FROM @priced_rows
GROUP BY ALL
