WITH weeks AS (
    SELECT DISTINCT date_trunc('week', received_at)::DATE AS week_start FROM listen_feed
),
known AS (
    SELECT week_start, user_id, start_time, track_id, min(track_name) AS track_name,
        start_time - lag(start_time) OVER (
            PARTITION BY week_start, user_id ORDER BY start_time
        ) AS pause
    FROM (SELECT * FROM complete_history UNION ALL SELECT * FROM complete_feed)
    JOIN weeks ON origin = 'history' OR received_at < week_start + 7
    GROUP BY week_start, user_id, start_time, track_id
),
in_sessions AS (
    SELECT *, user_id || ':' || (1 + count(*) FILTER (pause > INTERVAL 1200 SECONDS) OVER (
        PARTITION BY week_start, user_id ORDER BY start_time
    )) AS session_id
    FROM known
),
longest AS (
    SELECT week_start, session_id
    FROM in_sessions
    GROUP BY week_start, session_id
    QUALIFY row_number() OVER (
        PARTITION BY week_start ORDER BY count(DISTINCT track_id) DESC, session_id
    ) <= 50
)
SELECT week_start, track_id, track_name, count(*) AS plays,
    count(DISTINCT user_id) AS distinct_users,
    row_number() OVER (
        PARTITION BY week_start ORDER BY plays DESC, track_name NULLS FIRST, track_id
    )::INT AS song_rank
FROM in_sessions JOIN longest USING (week_start, session_id)
GROUP BY week_start, track_id, track_name
QUALIFY song_rank <= 10
