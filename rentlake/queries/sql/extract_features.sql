WITH found AS (
    SELECT card_id, feature_name, default_value, try_cast(regexp_extract(features, regex, 1) AS BIGINT) AS number
    FROM (SELECT DISTINCT card_id, features FROM @card_readings WHERE features IS NOT NULL), feature_patterns
)
SELECT card_id, feature_name, coalesce(number, default_value) AS feature_value, number IS NOT NULL AS matched
FROM found
