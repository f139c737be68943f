WITH cards AS (SELECT DISTINCT * FROM @card_readings),
unread (website, field_name, wording) AS (
    SELECT website, 'price', price_text FROM cards WHERE price_written = ''
    UNION ALL SELECT website, 'condominium', condominium_text FROM cards WHERE condominium_written = ''
    UNION ALL SELECT website, 'area', features FROM cards WHERE area_written = ''
    UNION ALL SELECT website, 'bedrooms', features FROM cards WHERE bedrooms_written = ''
    UNION ALL SELECT website, 'bathrooms', features FROM cards WHERE bathrooms_written = ''
    UNION ALL SELECT website, 'garage', features FROM cards WHERE garage_written = ''
),
shapes AS (
    SELECT
        field_name,
        trim(regexp_replace(regexp_replace(wording, '[0-9]+', '9', 'g'), '[\s\v\x85\p{Z}]+', ' ', 'g')) AS shape,
        count(*) AS cards,
        count(DISTINCT website) AS websites
    FROM unread
    GROUP BY ALL
)
SELECT
    field_name,
    CAST(row_number() OVER (PARTITION BY field_name ORDER BY cards DESC, shape) AS INTEGER) AS place,
    shape, cards, websites
FROM shapes
QUALIFY place <= 20
