SELECT
    website,
    run_date,
    url,
    capture_id,
    make_timestamp(epoch_us(fetched_at)) AS fetched_at,
    strlen(html) AS html_bytes,
    count(DISTINCT capture_id) OVER page AS attempts
FROM page_captures
WINDOW page AS (PARTITION BY website, run_date, url)
QUALIFY row_number() OVER (page ORDER BY html IS NULL, fetched_at DESC, capture_id DESC) = 1
