WITH located AS (
    SELECT heard.user_id, heard.start_time,
        CASE WHEN edits.changed_at IS NULL THEN user_countries.country ELSE edits.country END
            AS country
    FROM complete_history AS heard
    ASOF LEFT JOIN edits ON heard.user_id = edits.user_id AND heard.start_time >= edits.changed_at
    LEFT JOIN user_countries ON heard.user_id = user_countries.user_id
)
SELECT date_trunc('month', start_time)::DATE AS month_start, country, count(*) AS plays,
    count(DISTINCT user_id) AS distinct_users
FROM located
GROUP BY month_start, country
