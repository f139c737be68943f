SELECT
    card_id, website, run_date, search_url, page_no, card_pos,
    price, condominium, address, neighborhood, area, bedrooms, bathrooms, garage
FROM @card_readings
WHERE reason IS NULL
