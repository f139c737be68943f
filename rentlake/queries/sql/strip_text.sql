SELECT card_id, address, neighborhood FROM @card_readings
