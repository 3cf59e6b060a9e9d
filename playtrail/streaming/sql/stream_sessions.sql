WITH spaced AS (
    SELECT *, start_time - lag(start_time) OVER (PARTITION BY user_id ORDER BY start_time) AS pause
    FROM timely_feed
),
in_sessions AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 1200 SECONDS) OVER (
        PARTITION BY user_id ORDER BY start_time
    ) AS session_no
    FROM spaced
)
SELECT user_id, min(start_time) AS session_start, max(start_time) AS session_end, count(*) AS plays,
    count(DISTINCT track_id) AS tracks_count
FROM in_sessions
GROUP BY user_id, session_no
