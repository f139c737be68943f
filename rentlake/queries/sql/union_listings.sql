SELECT
    website,
    run_date,
    row_number() OVER (PARTITION BY website, run_date ORDER BY search_url, page_no, card_pos, row_id) - 1 AS listing_no,
    * EXCLUDE (website, run_date)
FROM raw_listings
