SELECT price, condominium, address, neighborhood, area, bedrooms, bathrooms, garage FROM raw_listings
