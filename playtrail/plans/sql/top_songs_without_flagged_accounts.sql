WITH flagged AS (
    SELECT user_id
    FROM complete_history
    QUALIFY count(*) OVER (
        PARTITION BY user_id ORDER BY start_time
        RANGE BETWEEN INTERVAL 3599 SECONDS PRECEDING AND CURRENT ROW
    ) > 30
),
longest AS (
    SELECT session_id
    FROM session_table ANTI JOIN flagged USING (user_id)
    ORDER BY tracks_count DESC, session_id
    LIMIT 50
)
SELECT track_id, track_name, count(*) AS plays, count(DISTINCT user_id) AS distinct_users,
    row_number() OVER (ORDER BY plays DESC, track_name NULLS FIRST, track_id)::INT AS song_rank
FROM session_listens JOIN longest USING (session_id)
GROUP BY track_id, track_name
QUALIFY song_rank <= 10
