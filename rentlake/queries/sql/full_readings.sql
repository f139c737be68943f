-- Card readings with price, fee and area also in full Brazilian notation.
WITH written AS (
    SELECT
        *,
        regexp_extract(price_text, 'R\$[\s\v\x85\p{Z}]*([0-9]+(?:\.[0-9]{3})*(?:,[0-9]+)?)', 1) AS p,
        regexp_extract(condominium_text, 'R\$[\s\v\x85\p{Z}]*([0-9]+(?:\.[0-9]{3})*(?:,[0-9]+)?)', 1) AS c,
        regexp_extract(features, '([0-9]+(?:\.[0-9]{3})*(?:,[0-9]+)?)[\s\v\x85\p{Z}]*m²', 1) AS a
    FROM @card_readings
)
SELECT
    *,
    try_cast(replace(replace(p, '.', ''), ',', '.') AS DOUBLE) AS full_price,
    try_cast(replace(replace(c, '.', ''), ',', '.') AS DOUBLE) AS full_condominium,
    try_cast(replace(replace(a, '.', ''), ',', '.') AS DOUBLE) AS full_area
FROM written
