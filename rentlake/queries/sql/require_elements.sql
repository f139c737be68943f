SELECT
    card_id, website, run_date, search_url, page_no, card_pos, make_timestamp(epoch_us(read_at)) AS read_at,
    price_text, condominium_text, address_text, neighborhood_text, features_text
FROM @card_readings
WHERE coalesce(reason, '') NOT LIKE 'missing%'
