SELECT card_id, website, run_date, search_url, page_no, card_pos, price_text, reason
FROM @card_readings
WHERE reason IS NOT NULL
