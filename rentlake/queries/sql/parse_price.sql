SELECT card_id, price FROM @card_readings
