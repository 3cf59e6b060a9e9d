WITH longest AS (
    SELECT date_trunc('month', session_start)::DATE AS month_start, session_id
    FROM session_table
    QUALIFY row_number() OVER (
        PARTITION BY month_start ORDER BY tracks_count DESC, session_id
    ) <= 50
)
SELECT month_start, track_id, track_name, count(*) AS plays,
    count(DISTINCT user_id) AS distinct_users,
    row_number() OVER (
        PARTITION BY month_start ORDER BY plays DESC, track_name NULLS FIRST, track_id
    )::INT AS song_rank
FROM session_listens JOIN longest USING (session_id)
GROUP BY month_start, track_id, track_name
QUALIFY song_rank <= 10
