WITH ranked AS (
    SELECT session_id, row_number() OVER (ORDER BY tracks_count DESC, session_id) AS session_rank
    FROM session_table
),
cutoffs AS (SELECT unnest([10, 25, 50, 100, 250]) AS top_sessions)
SELECT top_sessions, track_id, track_name, count(*) AS plays,
    count(DISTINCT user_id) AS distinct_users,
    row_number() OVER (
        PARTITION BY top_sessions ORDER BY plays DESC, track_name NULLS FIRST, track_id
    )::INT AS song_rank
FROM session_listens JOIN ranked USING (session_id) JOIN cutoffs ON session_rank <= top_sessions
GROUP BY top_sessions, track_id, track_name
QUALIFY song_rank <= 10
