SELECT card_id, area FROM @card_readings
