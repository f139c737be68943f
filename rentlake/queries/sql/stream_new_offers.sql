SELECT row_id, website, address, neighborhood, area, bedrooms, bathrooms, garage, run_date AS first_seen, price
FROM @priced_rows
QUALIFY row_number() OVER (
    PARTITION BY website, address, neighborhood, area, bedrooms, bathrooms, garage ORDER BY run_date, row_id
) = 1
