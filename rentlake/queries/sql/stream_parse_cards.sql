WITH cards AS (SELECT DISTINCT * FROM @card_readings)
SELECT card_id, website, run_date, reason, price, condominium, address, neighborhood, area, bedrooms, bathrooms, garage
FROM cards
WHERE reason IS NULL
UNION ALL BY NAME
SELECT card_id, website, run_date, reason FROM cards WHERE reason IS NOT NULL
