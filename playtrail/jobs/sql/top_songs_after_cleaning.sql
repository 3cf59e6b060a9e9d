WITH clean AS (
    SELECT user_id, start_time, track_id, min(track_name) AS track_name,
        start_time - lag(start_time) OVER (PARTITION BY user_id ORDER BY start_time) AS pause
    FROM complete_history
    WHERE length(track_name) <= 500 AND start_time BETWEEN '2000-01-01' AND '2030-01-01'
    GROUP BY user_id, start_time, track_id
),
in_sessions AS (
    SELECT *, user_id || ':' || (1 + count(*) FILTER (pause > INTERVAL 1200 SECONDS) OVER (
        PARTITION BY user_id ORDER BY start_time
    )) AS session_id
    FROM clean
),
longest AS (
    SELECT session_id FROM in_sessions
    GROUP BY session_id
    ORDER BY count(DISTINCT track_id) DESC, session_id
    LIMIT 50
)
SELECT track_id, track_name, count(*) AS plays, count(DISTINCT user_id) AS distinct_users,
    coalesce(string_agg(DISTINCT country, ',' ORDER BY country), '') AS countries
FROM in_sessions JOIN longest USING (session_id) LEFT JOIN user_countries USING (user_id)
GROUP BY track_id, track_name
ORDER BY plays DESC, track_name, track_id
LIMIT 10
