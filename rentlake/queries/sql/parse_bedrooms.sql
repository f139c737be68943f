SELECT card_id, bedrooms FROM @card_readings
