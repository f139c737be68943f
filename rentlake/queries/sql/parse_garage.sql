SELECT card_id, garage FROM @card_readings
