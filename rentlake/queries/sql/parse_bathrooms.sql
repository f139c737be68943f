SELECT card_id, bathrooms FROM @card_readings
