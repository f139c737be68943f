WITH addresses AS (
    SELECT DISTINCT neighborhood, address FROM @plain_rows WHERE neighborhood <> '' AND length(address) >= 3
),
trigrams AS (
    SELECT DISTINCT neighborhood, address, substring(address, place, 3) AS trigram
    FROM (SELECT *, unnest(range(1, length(address) - 1)) AS place FROM addresses)
),
sized AS (SELECT *, count(*) OVER (PARTITION BY neighborhood, address) AS size FROM trigrams)
SELECT
    neighborhood,
    a.address AS address_a,
    b.address AS address_b,
    count(*) / (max(a.size) + max(b.size) - count(*)) AS similarity
FROM sized AS a JOIN sized AS b USING (neighborhood, trigram)
WHERE a.address < b.address
GROUP BY ALL
HAVING 17 * count(*) >= 7 * (max(a.size) + max(b.size))
