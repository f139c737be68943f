SELECT DISTINCT * FROM raw_listings
