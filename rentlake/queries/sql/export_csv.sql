SELECT
    price, condominium, nullif(address, '') AS address, nullif(neighborhood, '') AS neighborhood,
    area, bedrooms, bathrooms, garage
FROM raw_listings
