WITH named AS (
    SELECT *, start_time - lag(start_time) OVER (PARTITION BY user_id ORDER BY start_time) AS pause
    FROM history
    WHERE user_id IS NOT NULL AND start_time IS NOT NULL
        AND artist_name IS NOT NULL AND track_name IS NOT NULL
),
in_sessions AS (
    SELECT *, user_id || ':' || (1 + count(*) FILTER (pause > INTERVAL 1200 SECONDS) OVER (
        PARTITION BY user_id ORDER BY start_time
    )) AS session_id
    FROM named
),
longest AS (
    SELECT session_id FROM in_sessions
    GROUP BY session_id
    ORDER BY count(DISTINCT (artist_name, track_name)) DESC, session_id
    LIMIT 50
)
SELECT artist_name, track_name, count(*) AS plays, count(DISTINCT user_id) AS distinct_users,
    row_number() OVER (ORDER BY plays DESC, track_name, artist_name)::INT AS song_rank
FROM in_sessions JOIN longest USING (session_id)
GROUP BY artist_name, track_name
QUALIFY song_rank <= 10
