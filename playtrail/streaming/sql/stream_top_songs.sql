WITH spaced AS (
    SELECT *, start_time - lag(start_time) OVER (PARTITION BY user_id ORDER BY start_time) AS pause
    FROM complete_feed
),
in_sessions AS (
    SELECT *, user_id || ':' || (1 + count(*) FILTER (pause > INTERVAL 1200 SECONDS) OVER (
        PARTITION BY user_id ORDER BY start_time
    )) AS session_id
    FROM spaced
),
longest AS (
    SELECT session_id FROM in_sessions
    GROUP BY session_id
    ORDER BY count(DISTINCT track_id) DESC, session_id
    LIMIT 50
)
SELECT track_id, track_name, count(*) AS plays, count(DISTINCT user_id) AS distinct_users,
    row_number() OVER (ORDER BY plays DESC, track_name NULLS FIRST, track_id)::INT AS song_rank
FROM in_sessions JOIN longest USING (session_id)
GROUP BY track_id, track_name
QUALIFY song_rank <= 10
