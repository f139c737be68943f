SELECT
    card_id, website, run_date, full_price AS price, full_condominium AS condominium,
    address, neighborhood, full_area AS area, bedrooms, bathrooms, garage
FROM @full_readings
WHERE coalesce(reason, '') NOT LIKE 'missing%' AND full_price IS NOT NULL
