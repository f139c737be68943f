SELECT
    website,
    make_timestamp((epoch_us(fetched_at) // 600000000 - steps_back) * 600000000) AS window_start,
    count(*) AS captures,
    count(*) FILTER (html IS NULL OR html = '') AS failed,
    count(*) FILTER (epoch_us(stored_at) - epoch_us(fetched_at) > 3600000000) AS delayed,
    CAST(sum(coalesce(strlen(html), 0)) AS BIGINT) AS html_bytes
FROM (SELECT *, unnest([0, 1, 2]) AS steps_back FROM (SELECT DISTINCT * FROM page_captures))
GROUP BY ALL
