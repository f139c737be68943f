WITH held AS (
    SELECT rerun_id, price, condominium, address, neighborhood, area, bedrooms, bathrooms, garage
    FROM raw_listings JOIN reruns USING (website, run_date)
),
delivered AS (
    SELECT rerun_id, price, condominium, address, neighborhood, area, bedrooms, bathrooms, garage FROM rerun_listings
),
shared AS (SELECT * FROM held INTERSECT ALL SELECT * FROM delivered),
sizes AS (
    SELECT
        rerun_id,
        website,
        run_date,
        (SELECT count(*) FROM held WHERE held.rerun_id = reruns.rerun_id) AS stored_rows,
        (SELECT count(*) FROM delivered WHERE delivered.rerun_id = reruns.rerun_id) AS rerun_rows,
        (SELECT count(*) FROM shared WHERE shared.rerun_id = reruns.rerun_id) AS common_rows
    FROM reruns
)
SELECT *, stored_rows - common_rows AS lost_rows, rerun_rows - common_rows AS gained_rows FROM sizes
