WITH located AS (
    SELECT *, date_trunc('month', session_start)::DATE AS month_start
    FROM session_table LEFT JOIN user_countries USING (user_id)
)
SELECT ['country_month', 'country', 'month', 'all'][1 + grouping(country, month_start)] AS grain,
    country, month_start,
    count(*) AS sessions,
    sum(plays)::BIGINT AS plays,
    count(DISTINCT user_id) AS distinct_users,
    avg(tracks_count) AS avg_tracks_count
FROM located
GROUP BY CUBE (country, month_start)
HAVING count(*) > 0
