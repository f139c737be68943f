WITH readings AS (SELECT DISTINCT card_id, website, search_url, page_no, epoch_us(read_at) AS micros FROM card_texts),
pauses AS (
    SELECT *, micros - lag(micros) OVER (PARTITION BY website, search_url ORDER BY micros) AS pause FROM readings
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 300000000) OVER (PARTITION BY website, search_url ORDER BY micros) AS session_no
    FROM pauses
)
SELECT
    website,
    search_url,
    make_timestamp(min(micros)) AS started_at,
    make_timestamp(max(micros)) AS ended_at,
    count(*) AS cards,
    min(page_no) AS first_page,
    max(page_no) AS last_page
FROM numbered
GROUP BY website, search_url, session_no
