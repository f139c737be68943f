SELECT card_id, condominium FROM @card_readings
