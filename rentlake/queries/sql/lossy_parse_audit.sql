WITH cards AS (SELECT DISTINCT * FROM @full_readings),
readings (website, field_name, by_default, in_full) AS (
    SELECT website, 'price', price, full_price FROM cards
    UNION ALL SELECT website, 'condominium', condominium, full_condominium FROM cards
    UNION ALL SELECT website, 'area', area, full_area FROM cards
)
SELECT
    website,
    field_name,
    count(*) AS cards,
    count(*) FILTER (by_default = in_full) AS agree,
    count(*) FILTER (by_default <> in_full) AS misread,
    count(by_default) FILTER (in_full IS NULL) AS only_default,
    count(in_full) FILTER (by_default IS NULL) AS only_full,
    count(*) FILTER (by_default IS NULL AND in_full IS NULL) AS neither
FROM readings
GROUP BY ALL
