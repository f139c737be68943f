WITH winners AS (
    SELECT rerun_id, website, run_date
    FROM reruns
    WHERE outcome = 'ok'
    QUALIFY row_number() OVER (PARTITION BY website, run_date ORDER BY finished_at DESC NULLS LAST, rerun_id DESC) = 1
)
SELECT * FROM winners JOIN rerun_listings USING (rerun_id)
UNION ALL BY NAME
SELECT * EXCLUDE (row_id) FROM raw_listings ANTI JOIN winners USING (website, run_date)
