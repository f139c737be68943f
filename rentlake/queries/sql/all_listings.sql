-- What a faithful copy of the history holds.
SELECT * FROM raw_listings
