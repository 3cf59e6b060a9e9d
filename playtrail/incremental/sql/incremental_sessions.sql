WITH merged AS (
    SELECT user_id, start_time, track_id, min(session_id) AS history_session_id,
        start_time - lag(start_time) OVER (PARTITION BY user_id ORDER BY start_time) AS pause
    FROM (SELECT * FROM session_listens UNION ALL BY NAME SELECT * FROM complete_feed)
    GROUP BY user_id, start_time, track_id
),
in_sessions AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 1200 SECONDS) OVER (
        PARTITION BY user_id ORDER BY start_time
    ) AS session_no
    FROM merged
)
SELECT user_id, min(start_time) AS session_start, max(start_time) AS session_end, count(*) AS plays,
    count(DISTINCT track_id) AS tracks_count,
    count(DISTINCT history_session_id) AS history_sessions
FROM in_sessions
GROUP BY user_id, session_no
