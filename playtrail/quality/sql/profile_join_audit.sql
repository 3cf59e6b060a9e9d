WITH mentions AS (
    SELECT user_id, true AS is_listen, NULL AS country FROM history WHERE track_id IS NOT NULL
    UNION ALL
    SELECT user_id, false, country FROM profiles
)
SELECT user_id,
    count(*) FILTER (is_listen) AS plays,
    count(*) FILTER (NOT is_listen) AS profile_rows,
    count(DISTINCT country) AS country_count,
    plays * greatest(profile_rows - 1, 0) AS extra_plays,
    CASE
        WHEN profile_rows = 0 THEN 'no_profile'
        WHEN country_count > 1 THEN 'conflicting'
        WHEN profile_rows > 1 THEN 'repeated'
        WHEN country_count = 0 THEN 'no_country'
        ELSE 'ok'
    END AS status
FROM mentions
WHERE user_id IS NOT NULL
GROUP BY user_id
